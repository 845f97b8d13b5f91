"""Parse and classify language model replies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

YES = "True"
NO = "False"
HTTP_OK = 200
REPLY_CLASSES = (
    "failed",
    "strict_true",
    "strict_false",
    "loose_true",
    "loose_false",
    "unclear",
)


def is_yes(reply: Column) -> Column:
    """Parse a reply strictly: true only for the exact string ``True``, false for anything else, including null."""
    return reply.eqNullSafe(YES)


def is_successful_call(http_status: Column) -> Column:
    """Return whether a call succeeded. The status is null after a timeout."""
    return http_status.eqNullSafe(HTTP_OK)


def parse_logged_answer(reply: Column, http_status: Column) -> Column:
    """Parse a logged reply strictly. Failed calls return null so they are not mistaken for negative answers."""
    return F.when(is_successful_call(http_status), is_yes(reply))


def classify_reply(reply: Column, http_status: Column) -> Column:
    """Classify a reply into ``REPLY_CLASSES``. A loose reply starts with the expected word but is not an exact match."""
    return (
        F.when(~is_successful_call(http_status), "failed")
        .when(reply == YES, "strict_true")
        .when(reply == NO, "strict_false")
        .when(_starts_with_word(reply, YES), "loose_true")
        .when(_starts_with_word(reply, NO), "loose_false")
        .otherwise("unclear")
    )


def _starts_with_word(text: Column, word: str) -> Column:
    return text.rlike(rf"(?i)\A[^a-z]*{word}(?![a-z])")
