"""Feature engineering for the Spark ML estimators."""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.vectors.scoring import to_column, to_matrix, normalize_rows

_NUM_HASH_FEATURES = 2**15


def normalized_features(embedding: Column) -> Column:
    """Return the L2-normalized embedding as a ``features`` vector column."""

    @F.arrow_udf("array<double>")
    def normalize(embeddings: pa.Array) -> pa.Array:
        return to_column(normalize_rows(to_matrix(embeddings), np.float64))

    return array_to_vector(normalize(embedding)).alias("features")


def with_text_features(texts: DataFrame) -> DataFrame:
    """Add ``features``: hashed unigrams and bigrams of ``feature_text``. Bigrams distinguish ``no pets`` from ``pets``."""
    tokens = F.regexp_extract_all(F.lower("feature_text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        texts.withColumn("words", tokens)
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    ).drop("words", "pairs", "terms")
