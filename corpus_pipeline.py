"""Pipeline from raw documents to training sequences: two filters, exact and near deduplication, then packing.

Each stage is a function of ``(spark, docs, sf_dir)``. It evaluates every row of ``docs`` and returns the retained
rows with the input schema unchanged, except for the last stage, which returns document chunks. Both filters are
trained on the labelled tables in ``sf_dir``, so a document's result does not depend on the other rows in ``docs``.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from porchlight.llm.exact_dedup import drop_exact_duplicates
from porchlight.llm.language_id import filter_by_language, train_identifier
from porchlight.llm.plans import sequence_layout
from porchlight.llm.simhash import drop_near_duplicates
from porchlight.llm.staging import stored
from porchlight.llm.toxicity import drop_toxic, train_scorer
from porchlight.sources.inputs import load_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.3. Null and empty texts score lowest; duplicate rows get the same result."""
    scorer = train_scorer(
        load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, scorer)


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as a trained language, including null texts and those with no letters."""
    return filter_by_language(
        docs, train_identifier(load_table(spark, sf_dir, "documents"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, linked by SimHash Hamming distance <= 4 over four-word shingles."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences. A null or empty text contributes only its end token."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
