"""Plans that train models on logged answers and stored embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.columns import PLATFORM_ID
from porchlight.flags import Flag
from porchlight.learning.classifiers import (
    classify_entries,
    classify_texts,
    build_labelled_texts,
)
from porchlight.learning.clusters import cluster_entries
from porchlight.learning.tuned_encoder import (
    TunedEncoder,
    compare_encoders,
    tune_encoder,
)
from porchlight.plans.common import load_collection_entries, get_configured_encoder
from porchlight.sources.inputs import load_flags, load_history, load_table
from porchlight.sources.workspace import materialize, new_temp_path


def distilled_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flag for every listing version with a text classifier trained on the logged answers.

    Labelled versions from September 2024 onward are held out to evaluate whether it could replace the hosted model.
    """
    return classify_texts(
        _load_labelled_texts(spark, data_dir, load_flags(spark, data_dir)),
        new_temp_path(spark, "text_models"),
    )


def cache_vector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each live cache entry's answer against a classifier trained on the entries' embeddings.

    ``is_suspect`` marks cached answers that disagree with the prediction and are candidates for relabelling.
    """
    return classify_entries(
        load_table(spark, data_dir, "cache_entries"), load_flags(spark, data_dir)
    )


def listing_vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing in the search collection to a cluster.

    Also writes the collection partitioned by cluster, so a search can scan only the nearest clusters.
    """
    clustered_df = cluster_entries(
        load_collection_entries(spark, data_dir), new_temp_path(spark, "clusters")
    )
    return clustered_df.select(
        PLATFORM_ID, "cluster_id", "cluster_size", "squared_distance"
    )


def domain_encoder_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save an encoder for each flag, then compare cache reuse before and after on held-out versions."""
    flags = load_flags(spark, data_dir)
    base_encoder = get_configured_encoder(spark)
    labelled_df = materialize(
        _load_labelled_texts(spark, data_dir, flags).filter(F.col("label").isNotNull())
    )
    model_dir = new_temp_path(spark, "tuned_encoders")
    tuned_encoders = {}
    for flag_index, flag in enumerate(flags):
        tune_encoder(labelled_df, flag, base_encoder).save(
            spark, f"{model_dir}/{flag_index}.json"
        )
        tuned_encoders[flag] = TunedEncoder.restore(
            spark, f"{model_dir}/{flag_index}.json", base_encoder
        )
    metrics_df = compare_encoders(labelled_df, base_encoder, tuned_encoders)
    return metrics_df.withColumn("base_encoder", F.lit(base_encoder.name))


def _load_labelled_texts(
    spark: SparkSession, data_dir: str, flags: list[Flag]
) -> DataFrame:
    return build_labelled_texts(
        load_history(spark, data_dir),
        flags,
        load_table(spark, data_dir, "model_replies"),
    )
