"""Sort keys: order-preserving string encodings of values, with nulls last.

Concatenated keys sort by the first value, then by the second, and so on. A *position* is such a
composite key. It lets one cache hold entries from runs that were ordered by different columns.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_AFTER_HEX_DIGITS = "~"
_BEFORE_HEX_DIGITS = "!"
_SIGN_BIT = -(2**63)


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal, which is independent of the session time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def number_key(number: Column) -> Column:
    """Return the sort key for an integer."""
    unsigned_hex = F.hex(number.cast("long").bitwiseXOR(F.lit(_SIGN_BIT)))
    return F.coalesce(F.lpad(unsigned_hex, 16, "0"), F.lit(_AFTER_HEX_DIGITS))


def time_key(time: Column) -> Column:
    """Return the sort key for a timestamp's wall-clock time."""
    seconds = (
        time.cast("timestamp_ntz") - timestamp_ntz_literal(datetime(1970, 1, 1))
    ).cast("decimal(19,6)")
    return number_key(seconds * 1_000_000)


def epoch_key(seconds: Column) -> Column:
    """Return the sort key for Unix epoch seconds stored as a double."""
    seconds = F.nanvl(seconds, F.lit(float("inf")))
    whole_seconds = F.floor(seconds)
    return F.concat(
        number_key(whole_seconds),
        number_key(F.floor((seconds - whole_seconds) * float(2**62))),
    )


def text_key(text: Column) -> Column:
    """Return the sort key for a string, in code-point order."""
    return F.coalesce(
        F.concat(F.hex(text), F.lit(_BEFORE_HEX_DIGITS)), F.lit(_AFTER_HEX_DIGITS)
    )
