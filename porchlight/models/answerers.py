"""Models that answer a DataFrame of yes/no prompts."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.functions.keywords import AMENITY_RULES, KeywordRule, keyword_answer
from porchlight.functions.replies import NO, YES, is_yes

MAX_REPLY_TOKENS = 300


class Model(Protocol):
    """Interface for models that reply to prompts."""

    def reply(self, prompts_df: DataFrame) -> DataFrame:
        """Add a ``reply`` column with the raw text response to each row's ``prompt``."""


class ChatClient(Protocol):
    """Client interface for a chat model."""

    def complete(self, prompt: str, max_tokens: int) -> str | None:
        """Return the reply to a single user message. Implementations must raise if the call fails."""


@dataclass(frozen=True)
class KeywordModel:
    """Answers prompts with keyword rules evaluated in the JVM, as a no-cost substitute for a language model."""

    rules: tuple[KeywordRule, ...] = AMENITY_RULES

    def reply(self, prompts_df: DataFrame) -> DataFrame:
        return prompts_df.withColumn(
            "reply",
            F.when(keyword_answer(F.col("prompt"), self.rules), YES).otherwise(NO),
        )


@dataclass(frozen=True)
class ChatModel:
    """Sends each prompt to a chat client, created once per task by ``connect``.

    Each task makes its calls sequentially, so ``max_concurrent_calls`` is a cluster-wide limit. A failed
    call fails the task; it is never recorded as a "no".
    """

    connect: Callable[[], ChatClient]
    max_concurrent_calls: int = 8
    max_tokens: int = MAX_REPLY_TOKENS

    def reply(self, prompts_df: DataFrame) -> DataFrame:
        def add_replies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            client = self.connect()
            for batch in batches:
                replies = [
                    client.complete(prompt, self.max_tokens)
                    for prompt in batch["prompt"].to_pylist()
                ]
                yield batch.append_column("reply", pa.array(replies, pa.string()))

        schema = prompts_df.withColumn("reply", F.lit(None).cast("string")).schema
        return prompts_df.repartition(self.max_concurrent_calls, "prompt").mapInArrow(
            add_replies, schema
        )


@dataclass(frozen=True)
class KeywordClient:
    """Chat client backed by keyword rules, for running ``ChatModel`` offline."""

    rules: tuple[KeywordRule, ...] = AMENITY_RULES

    def complete(self, prompt: str, max_tokens: int) -> str:
        text = prompt.lower()

        def contains_any(keywords: tuple[str, ...]) -> bool:
            return any(keyword in text for keyword in keywords)

        rule = next((rule for rule in self.rules if contains_any(rule.triggers)), None)
        is_match = (
            rule
            and (not rule.needs or contains_any(rule.needs))
            and not contains_any(rule.vetoes)
        )
        return YES if is_match else NO


class HostedChatClient:
    """Client for a hosted chat model. Executors need the ``openai`` package, which resolves its own credentials."""

    DEFAULT_MODEL = "gpt-4o-mini"

    def __init__(
        self,
        model: str = DEFAULT_MODEL,
        max_retries: int = 5,
        timeout_seconds: float = 60.0,
    ):
        try:
            import openai
        except ImportError as error:
            raise ImportError(
                "HostedChatClient needs the openai package on every executor"
            ) from error
        self._model = model
        self._completions = openai.OpenAI(
            max_retries=max_retries, timeout=timeout_seconds
        ).chat.completions

    def complete(self, prompt: str, max_tokens: int) -> str | None:
        message = {"role": "user", "content": prompt}
        response = self._completions.create(
            model=self._model, messages=[message], max_tokens=max_tokens
        )
        return response.choices[0].message.content


OFFLINE_MODEL = KeywordModel()


def ask(prompts_df: DataFrame, model: Model) -> DataFrame:
    """Add the model's ``reply`` and the strictly parsed ``feature_value``.

    Every Spark action calls the model again, so materialize the result.
    """
    return model.reply(prompts_df).withColumn("feature_value", is_yes(F.col("reply")))
