"""Plans that derive texts, prompts, ids and embeddings from listing versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.columns import EVENT_ID, PLATFORM_ID, SEARCH_LABELS
from porchlight.flags import fan_out, get_input_columns
from porchlight.functions.keywords import keyword_answer, match_keyword_rule
from porchlight.jobs.collection import entry_id, build_search_text
from porchlight.models.encoders import WORD_PATTERN, embed, with_embeddings
from porchlight.operators.history import deduplicate_versions, get_latest_per_listing
from porchlight.operators.snapshot import get_current_listings
from porchlight.plans.common import get_configured_encoder
from porchlight.sources.inputs import load_flags, load_history, load_table
from porchlight.sources.workspace import materialize


def feature_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the text used for cache similarity lookups, for each listing version and flag."""
    return _load_questions(spark, data_dir).select(
        EVENT_ID, "flag", "feature_text", "similarity_threshold"
    )


def prompt_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the prompt for each listing version and flag."""
    return _load_questions(spark, data_dir).select(EVENT_ID, "flag", "prompt")


def flag_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per current listing and flag, with the inputs needed to evaluate the flag."""
    questions_df = fan_out(
        get_current_listings(load_history(spark, data_dir)), load_flags(spark, data_dir)
    )
    return questions_df.select(
        EVENT_ID, "flag", "feature_text", "prompt", "similarity_threshold"
    )


def keyword_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each version's flag prompts with the keyword rules, returning the answer and the matching rule."""
    prompt = F.col("prompt")
    return prompt_render(spark, data_dir).select(
        EVENT_ID,
        "flag",
        match_keyword_rule(prompt).alias("branch"),
        keyword_answer(prompt).alias("feature_value"),
    )


def listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search text for each listing version."""
    history_df = load_history(spark, data_dir)
    return history_df.select(
        EVENT_ID, PLATFORM_ID, build_search_text(history_df)
    ).distinct()


def stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection entry id for each listing."""
    return (
        load_history(spark, data_dir)
        .select(PLATFORM_ID)
        .dropna()
        .distinct()
        .select(PLATFORM_ID, entry_id())
    )


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bag-of-words embedding of each distinct flag request text and search query."""
    requests_df = load_table(spark, data_dir, "flag_requests").select(
        F.col("feature_text").alias("text")
    )
    texts_df = requests_df.union(
        load_table(spark, data_dir, "search_queries").select("query_text")
    ).distinct()
    token_count = F.regexp_count(F.lower("text"), F.lit(WORD_PATTERN))
    return texts_df.select(
        "text",
        token_count.alias("token_count"),
        embed(F.col("text")).alias("embedding"),
    )


def embed_with_sentence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each listing's flag texts and search text (null ``flag``) with the session's sentence model.

    Texts come from the listing's latest version, regardless of status. The ``encoder`` column records which encoder
    produced the embeddings. The offline encoder is used when no model is configured.
    """
    flags = load_flags(spark, data_dir)
    encoder = get_configured_encoder(spark)
    listings_df = get_latest_per_listing(load_history(spark, data_dir))
    listings_df = materialize(
        listings_df.drop(
            *set(listings_df.columns)
            - {EVENT_ID, *SEARCH_LABELS, *get_input_columns(flags)}
        )
    )
    texts_df = listings_df.select(
        EVENT_ID,
        F.lit(None).cast("string").alias("flag"),
        build_search_text(listings_df),
    )
    texts_df = texts_df.union(
        fan_out(listings_df, flags).select(EVENT_ID, "flag", "feature_text")
    )
    return with_embeddings(texts_df, "text", encoder).withColumn(
        "encoder", F.lit(encoder.name)
    )


def _load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = load_flags(spark, data_dir)
    return fan_out(
        deduplicate_versions(load_history(spark, data_dir), get_input_columns(flags)),
        flags,
    )
