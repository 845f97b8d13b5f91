"""Call a model once per distinct prompt and cache its replies."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.columns import EVENT_ID
from porchlight.flags import Flag, fan_out
from porchlight.functions.ids import fingerprint
from porchlight.models.answerers import OFFLINE_MODEL, Model, ask
from porchlight.operators.keyed import filter_by_keys, salted_join
from porchlight.operators.reply_log import get_latest_version_answers
from porchlight.sources.batches import Batch, BatchDataset, CompactingDataset
from porchlight.sources.workspace import materialize, new_temp_path

PAID_CALLS_PER_BATCH = 10_000


class AnswerBook:
    """An exact-match cache of model replies, keyed by prompt and stored at ``location``.

    Uncached prompts are sent in batches of about ``portion_size``. Each batch is persisted before the next starts,
    so an interruption loses at most one batch of paid calls. The cache implements the model interface, so it can
    sit between the semantic cache and a paid model.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        model: Model = OFFLINE_MODEL,
        portion_size: int = 500_000,
    ):
        self._replies = CompactingDataset(spark, location)
        self._model = model
        self._portion_size = portion_size

    def answer(self, questions: DataFrame) -> DataFrame:
        """Add ``reply`` and ``feature_value`` for each row's ``prompt``. Reading the result triggers no model calls."""
        keyed = questions.withColumn("prompt_key", fingerprint("prompt"))
        prompts = materialize(
            keyed.groupBy("prompt_key", "prompt").agg(F.count("*").alias("copies"))
        )
        cached = self._known(prompts)
        new_batches = self._ask(
            prompts.drop("copies").join(cached, "prompt_key", "left_anti")
        )
        replies = (
            cached.union(self._replies.read(new_batches).select(*cached.columns))
            if new_batches
            else cached
        )
        return salted_join(keyed, replies, ["prompt_key"], sizes=prompts).drop(
            "prompt_key"
        )

    def reply(self, prompts: DataFrame) -> DataFrame:
        """Add the ``reply`` to each row's ``prompt``."""
        return self.answer(materialize(prompts)).drop("feature_value")

    def _known(self, prompts: DataFrame) -> DataFrame:
        """Look up cached replies. Filtering by key avoids shuffling a large cache for a few prompts."""
        if batches := self._replies.batches():
            return materialize(
                filter_by_keys(
                    self._replies.read(batches).drop("prompt"), prompts, ["prompt_key"]
                )
            )
        return prompts.limit(0).select(
            "prompt_key", F.lit("").alias("reply"), F.lit(False).alias("feature_value")
        )

    def _ask(self, prompts: DataFrame) -> list[Batch]:
        spark = prompts.sparkSession
        num_batches = math.ceil(prompts.count() / self._portion_size)
        bucketed = prompts.withColumn(
            "portion", F.pmod(F.xxhash64("prompt_key"), F.lit(num_batches))
        )
        if num_batches > 1:
            # Write one partition per batch so that each batch scans only its own prompts.
            staging = BatchDataset(spark, new_temp_path(spark, "prompts"), ["portion"])
            bucketed = staging.store(bucketed.hint("rebalance", "portion"))
        batches = (
            bucketed.filter(F.col("portion") == i).drop("portion")
            for i in range(num_batches)
        )
        return [self._replies.add(ask(batch, self._model)) for batch in batches]


def backfill_answers(
    listings: DataFrame, flags: Sequence[Flag], replies: DataFrame, cache: AnswerBook
) -> DataFrame:
    """Backfill every flag for every listing from successful logged calls, falling back to the model."""
    questions = fan_out(listings, flags).select(EVENT_ID, "flag", "prompt")
    joined = materialize(
        questions.join(
            get_latest_version_answers(replies), [EVENT_ID, "flag"], "left"
        ).fillna(0, "failed_calls")
    )
    is_unanswered = F.col("feature_value").isNull()
    from_model = cache.answer(
        joined.filter(is_unanswered).drop("feature_value")
    ).withColumn("answer_source", F.lit("model"))
    from_log = joined.filter(~is_unanswered).withColumn("answer_source", F.lit("log"))
    columns = [EVENT_ID, "flag", "answer_source", "feature_value", "failed_calls"]
    return from_log.select(*columns).union(from_model.select(*columns))
