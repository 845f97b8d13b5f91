"""Weighted MinHash document fingerprints using consistent weighted sampling, implemented in pure Spark SQL.

Each text is a bag of lowercased words weighted by term frequency. A sample selects one word and a quantized level of
its weight, so two texts collide with probability ``sum(min(counts)) / sum(max(counts))``, their generalized Jaccard
similarity (Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010). Words are counted within
each row and samples are aggregated map-side, so only one small row per text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.llm.texts import null_to_empty

NUM_SAMPLES = 64

# Each sample's 64-bit hash is split into two Gamma draws, a uniform draw and a tag identifying the word.
_GAMMA_BITS, _UNIFORM_BITS, _TAG_BITS = 14, 20, 16
_TAG_DIGITS = _TAG_BITS // 4
_FRACTION_BITS = 24


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of four hex digits per sample, which depends only on the text.

    Null texts and texts with no words share one fingerprint. Keys may be null. Rows with the same keys and text are
    deduplicated, and empty input yields empty output. Input already partitioned by one of the keys is not shuffled.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    rows = docs.select(*keys, null_to_empty("text")).toDF(*key_aliases, "text")
    terms = _with_term_counts(rows.withColumn("content", F.xxhash64("text")))
    exploded = terms.select(
        *key_aliases, "content", F.inline_outer("terms")
    ).withColumns(
        {"log_weight": F.log("weight"), **_build_gamma_tables(docs.sparkSession)}
    )
    minhashes = F.array(
        *(F.min(F.expr(_minhash_candidate_sql(sample))) for sample in range(samples))
    )
    tags = F.transform(
        "winners",
        lambda minhash: F.lpad(
            F.hex(minhash.bitwiseAND(2**_TAG_BITS - 1)), _TAG_DIGITS, "0"
        ),
    )
    signatures = exploded.groupBy(*key_aliases, "content").agg(
        minhashes.alias("winners")
    )
    return signatures.select(*key_aliases, F.lower(F.array_join(tags, ""))).toDF(
        *keys, "fingerprint"
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    starts = F.sequence(F.lit(1), F.octet_length(left), F.lit(_TAG_DIGITS))
    left, right = left.cast("binary"), right.cast("binary")
    matches = F.filter(
        starts,
        lambda pos: F.substring(left, pos, _TAG_DIGITS)
        == F.substring(right, pos, _TAG_DIGITS),
    )
    return F.size(matches) / F.size(starts)


def _with_term_counts(df: DataFrame) -> DataFrame:
    """Add ``terms``, the hash and count of each distinct word, by run-length encoding the sorted word hashes."""
    words = F.array_remove(F.split(F.lower("text"), r"\s+"), "")
    size = F.size("hashes")
    positions = F.sequence(F.lit(1), F.greatest(size, F.lit(1)))
    run_ends = F.filter(
        positions,
        lambda end: (end >= size) | (F.get("hashes", end) != F.get("hashes", end - 1)),
    )

    def build_term(end: Column, run_idx: Column) -> Column:
        count = end - F.coalesce(F.get("run_ends", run_idx - 1), F.lit(0))
        return F.struct(
            F.coalesce(F.get("hashes", end - 1), F.lit(0)).alias("term"),
            count.alias("weight"),
        )

    return (
        df.withColumn(
            "hashes", F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
        )
        .withColumn("run_ends", run_ends)
        .withColumn("terms", F.transform("run_ends", build_term))
    )


def _build_gamma_tables(spark: SparkSession) -> dict[str, Column]:
    """Build lookup tables of Gamma(2, 1) quantiles and their logarithms, saving three logarithms per sample.

    Quantile ``x`` solves ``x - ln(1 + x) = -ln(1 - p)``, computed with Newton's method starting above the root.
    """

    def compute_quantile(step: Column) -> Column:
        target = -F.log1p(-(step + 0.5) / 2**_GAMMA_BITS)
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(4)),
            target + F.sqrt(2 * target),
            lambda x, _: x - (x - F.log1p(x) - target) * (1 + x) / x,
        )

    steps = F.sequence(F.col("id"), F.lit(2**_GAMMA_BITS - 1))
    table = spark.range(0, 1, 1, 1).select(
        F.transform(steps, compute_quantile).alias("gamma")
    )
    return {
        "gamma": table.scalar(),
        "log_gamma": table.select(F.transform("gamma", F.ln)).scalar(),
    }


def _minhash_candidate_sql(sample: int) -> str:
    """Return SQL for a term's MinHash candidate in one sample: a long with ``ln a`` in the high bits and the tag below."""
    term_hash = f"xxhash64(term ^ {sample + 1}L)"
    rate = f"gamma[int({term_hash} & {2**_GAMMA_BITS - 1})]"
    log_scale = (
        f"log_gamma[int(shiftright({term_hash}, {_GAMMA_BITS}) & {2**_GAMMA_BITS - 1})]"
    )
    beta = f"((shiftright({term_hash}, {2 * _GAMMA_BITS}) & {2**_UNIFORM_BITS - 1}) * {2.0**-_UNIFORM_BITS}D)"
    level = f"floor(log_weight / {rate} + {beta})"
    log_a = f"{log_scale} - {rate} * ({level} - {beta} + 1D)"
    tag = f"(shiftright({term_hash}, {64 - _TAG_BITS}) + {level}) & {2**_TAG_BITS - 1}"
    return f"shiftleft(floor(({log_a}) * {2**_FRACTION_BITS}D), {_TAG_BITS}) | ({tag})"
