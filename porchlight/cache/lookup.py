"""Read-only cache lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.cache.inputs import is_comparable, get_active_entries
from porchlight.flags import Flag, flag_threshold
from porchlight.functions.ids import fingerprint
from porchlight.operators.keyed import salted_join
from porchlight.sources.workspace import materialize
from porchlight.vectors.joins import find_top_matches
from porchlight.vectors.options import EXACT, JoinOptions


def look_up(
    requests: DataFrame,
    entries: DataFrame,
    flags: Sequence[Flag],
    options: JoinOptions = EXACT,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return each distinct request, without its embedding, with an ``outcome`` of ``hit``, ``miss`` or ``rejected``.

    A hit includes the ``entry_id``, ``feature_value``, ``similarity_score`` and ``carried`` columns of the most
    similar active entry for its flag. Ties go to the oldest entry. Each distinct embedding is scored once.
    """
    keyed = requests.withColumn(
        "key", F.when(is_comparable(flags), fingerprint("flag", "embedding"))
    )
    probes = (
        keyed.filter(is_comparable(flags))
        .groupBy(
            "key",
            F.col("flag").alias("space"),
            flag_threshold(flags).alias("threshold"),
        )
        .agg(F.first("embedding").alias("embedding"))
    )
    match = F.struct("entry_id", "feature_value", *carried).alias("match")
    targets = get_active_entries(entries, flags).select(
        F.col("flag").alias("space"), "position", "embedding", match
    )
    matches = find_top_matches(probes, targets, options=options)
    matches = matches.select("key", "match.*", F.col("score").alias("similarity_score"))
    # Rejected requests use their own id as the join key: it matches nothing and avoids skew on null keys.
    temp_cols = {
        "is_rejected": F.col("key").isNull(),
        "key": F.coalesce("key", F.col("request_id").cast("string")),
    }
    deduped = materialize(keyed.drop("embedding").withColumns(temp_cols).distinct())
    joined = salted_join(
        deduped,
        matches,
        ["key"],
        "left",
        sizes=deduped.groupBy("key").agg(F.count("*").alias("copies")),
    )
    outcome = (
        F.when(F.col("is_rejected"), "rejected")
        .when(F.col("entry_id").isNull(), "miss")
        .otherwise("hit")
    )
    return joined.withColumn("outcome", outcome).drop(*temp_cols)


def compute_entry_usage(lookups: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each entry's hit count, distinct text count, lowest similarity score and latest hit time."""
    usage = (
        lookups.filter(F.col("outcome") == "hit")
        .groupBy("entry_id")
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("feature_text").alias("distinct_texts"),
            F.min("similarity_score").alias("lowest_score"),
            F.max("requested_at").alias("last_hit_at"),
        )
    )
    return (
        entries.select("entry_id", "flag")
        .join(usage, "entry_id", "left")
        .fillna(0, ["hits", "distinct_texts"])
    )
