"""Train a classifier per flag, using existing language model answers as labels."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from urllib.parse import quote

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.cache.inputs import get_active_entries
from porchlight.columns import EVENT_ID, EVENT_TIME
from porchlight.flags import Flag, fan_out, get_input_columns
from porchlight.functions.ids import fingerprint
from porchlight.functions.ordering import timestamp_ntz_literal
from porchlight.learning.features import normalized_features, with_text_features
from porchlight.operators.history import deduplicate_versions
from porchlight.operators.keyed import salted_join
from porchlight.operators.reply_log import build_version_labels
from porchlight.sources.workspace import materialize

logger = logging.getLogger(__name__)

TEST_SPLIT_START = datetime(2024, 9, 1)
# Entry ids are random, so these prefixes hold out a quarter of the entries as the test set.
TEST_ID_PREFIXES = ("0", "1", "2", "3")
_MAX_CONCURRENT_FITS = 4


def build_labelled_texts(
    history: DataFrame,
    flags: Sequence[Flag],
    replies: DataFrame,
    test_start: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Return the text for each version and flag, with its logged ``label`` and a ``data_split`` based on event time."""
    versions = deduplicate_versions(history, {EVENT_TIME, *get_input_columns(flags)})
    texts = fan_out(versions, flags).select(
        EVENT_ID, EVENT_TIME, "flag", "feature_text"
    )
    split = (
        F.when(F.col("label").isNull(), "unlabeled")
        .when(F.col(EVENT_TIME) < timestamp_ntz_literal(test_start), "train")
        .otherwise("test")
    )
    return texts.join(
        build_version_labels(replies), [EVENT_ID, "flag"], "left"
    ).withColumn("data_split", split)


def classify_texts(labelled: DataFrame, models_location: str) -> DataFrame:
    """Train and save a model per flag on the ``train`` split, then score every row with the reloaded model.

    Each distinct text is featurized and scored once, and is weighted by its label counts during training.
    """
    keyed = materialize(labelled.withColumn("key", fingerprint("flag", "feature_text")))
    is_train = F.col("data_split") == "train"
    texts = keyed.groupBy("key", "flag", "feature_text").agg(
        F.count("*").alias("copies"),
        F.array(
            F.count_if(is_train & ~F.col("label")),
            F.count_if(is_train & F.col("label")),
        ).alias("votes"),
    )
    texts = materialize(
        with_text_features(texts).select("key", "flag", "copies", "votes", "features")
    )
    examples = texts.select(
        "flag", "features", F.posexplode("votes").alias("label", "weight")
    ).filter("weight > 0")

    def train_and_save(flag: str, flag_examples: DataFrame) -> LogisticRegressionModel:
        path = f"{models_location}/flag={quote(flag, safe='')}"
        estimator = LogisticRegression(
            family="binomial", weightCol="weight", regParam=0.001, standardization=False
        )
        estimator.setMaxIter(25).fit(flag_examples).save(path)
        return LogisticRegressionModel.load(path)

    scored = _predict(texts, _train_per_flag(examples, train_and_save)).select(
        "key", "copies", "probability", "predicted"
    )
    predictions = salted_join(keyed, scored, ["key"])
    _log_accuracy(predictions, "label")
    return predictions.select(
        EVENT_ID, "flag", "data_split", "label", "probability", "predicted"
    )


def classify_entries(entries: DataFrame, flags: Sequence[Flag]) -> DataFrame:
    """Train a model per flag on the active entries' embeddings, and mark cached answers that it disagrees with."""
    split = F.when(
        F.left("entry_id", F.lit(1)).isin(*TEST_ID_PREFIXES), "test"
    ).otherwise("train")
    featurized = materialize(
        get_active_entries(entries, flags).select(
            "entry_id",
            "flag",
            split.alias("data_split"),
            "feature_value",
            normalized_features(F.col("embedding")),
        )
    )
    examples = featurized.filter(F.col("data_split") == "train").withColumn(
        "label", F.col("feature_value").cast("int")
    )
    estimator = LogisticRegression(family="binomial", regParam=0.03, maxIter=25)
    predictions = _predict(
        featurized,
        _train_per_flag(
            examples, lambda _, flag_examples: estimator.fit(flag_examples)
        ),
    )
    _log_accuracy(predictions, "feature_value")
    return predictions.drop("features").withColumn(
        "is_suspect", F.col("predicted") != F.col("feature_value")
    )


def compute_test_accuracy(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return the number of ``test`` rows and their accuracy against ``label_col``, per flag."""
    is_correct = (F.col("predicted") == F.col(label_col)).cast("int")
    test_df = predictions.filter(F.col("data_split") == "test")
    return test_df.groupBy("flag").agg(
        F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
    )


def _train_per_flag(
    examples: DataFrame, train_fn: Callable[[str, DataFrame], LogisticRegressionModel]
) -> dict[str, LogisticRegressionModel]:
    """Train one model per flag. Each fit is a distributed job; a few run concurrently to use idle time between iterations."""
    flag_names = [row.flag for row in examples.select("flag").distinct().collect()]
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        return dict(
            zip(
                flag_names,
                pool.map(
                    lambda name: train_fn(name, examples.filter(F.col("flag") == name)),
                    flag_names,
                ),
            )
        )


def _predict(df: DataFrame, models: Mapping[str, LogisticRegressionModel]) -> DataFrame:
    """Add ``probability`` and ``predicted``, dropping rows whose flag has no model."""
    positive_probability = vector_to_array("probability")[1].alias("probability")
    scored = [
        model.transform(df.filter(F.col("flag") == name)).select(
            *df.columns, positive_probability
        )
        for name, model in models.items()
    ]
    empty_df = df.limit(0).withColumn("probability", F.lit(0.0))
    return reduce(DataFrame.union, scored, empty_df).withColumn(
        "predicted", F.col("probability") >= 0.5
    )


def _log_accuracy(predictions: DataFrame, label_col: str) -> None:
    for row in compute_test_accuracy(predictions, label_col).collect():
        logger.info("%s: %d test rows, accuracy %.3f", *row)
