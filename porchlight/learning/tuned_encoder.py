"""Fine-tune an encoder on logged answers to separate the embeddings of texts with different answers."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.cache.tuning import reuse_quality
from porchlight.columns import EVENT_ID, EVENT_TIME
from porchlight.flags import Flag, flag_threshold
from porchlight.functions.embeddings import is_valid_embedding
from porchlight.functions.ids import fingerprint
from porchlight.functions.ordering import number_key, time_key
from porchlight.learning.features import normalized_features
from porchlight.models.encoders import EncodeFn, Encoder, embed
from porchlight.operators.tags import hit_rate
from porchlight.sources.files import create_json, read_json
from porchlight.sources.workspace import materialize
from porchlight.vectors.leaders import get_first_row_per_key, replay_from_empty
from porchlight.vectors.scoring import normalize_rows


@dataclass(frozen=True)
class TunedEncoder:
    """A frozen base encoder with a learned residual layer.

    The layer predicts the model's answer from the base embedding, then shifts the embedding by up to ``strength``
    along the normal of the decision boundary: in the positive direction for yes, in the negative direction for no.
    """

    base: Encoder
    weights: tuple[float, ...]
    intercept: float
    strength: float = 0.35

    @property
    def name(self) -> str:
        layer_hash = hashlib.sha256(
            repr((self.weights, self.intercept, self.strength)).encode()
        )
        return f"{self.base.name}+tuned-{layer_hash.hexdigest()[:12]}"

    @property
    def dimensions(self) -> int:
        return self.base.dimensions

    def load(self) -> EncodeFn:
        encode_base = self.base.load()
        weights = np.array(self.weights)
        max_shift = self.strength * normalize_rows(weights[None, :], np.float64)

        def encode(texts: list[str]) -> np.ndarray:
            vectors = normalize_rows(
                np.asarray(encode_base(texts), np.float64), np.float64
            )
            signed_confidence = np.tanh(
                (vectors @ weights + self.intercept) / 2
            ) * vectors.any(axis=1)
            return vectors + signed_confidence[:, None] * max_shift

        return encode

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the residual layer's parameters as a JSON file."""
        params = {
            "weights": self.weights,
            "intercept": self.intercept,
            "strength": self.strength,
        }
        create_json(spark, location, {"base": self.base.name, **params})

    @classmethod
    def restore(
        cls, spark: SparkSession, location: str, base: Encoder
    ) -> "TunedEncoder":
        """Load the encoder saved at ``location``. ``base`` must be the encoder that it was tuned on."""
        params = read_json(spark, location)
        if params is None or params["base"] != base.name:
            raise ValueError(f"{location} holds no layer tuned for {base.name}")
        return cls(
            base, tuple(params["weights"]), params["intercept"], params["strength"]
        )


def tune_encoder(labelled: DataFrame, flag: Flag, base: Encoder) -> TunedEncoder:
    """Fit the residual layer for one flag's cache on its ``train`` rows, encoding each distinct (text, label) pair once."""
    train_df = labelled.filter(
        (F.col("data_split") == "train") & (F.col("flag") == flag.name)
    )
    examples = train_df.groupBy("feature_text", F.col("label").cast("int")).count()
    examples = materialize(
        examples.select(
            "label", "count", normalized_features(embed(F.col("feature_text"), base))
        )
    )
    if examples.isEmpty():
        return TunedEncoder(base, (0.0,) * base.dimensions, 0.0)
    model = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.003, maxIter=25
    ).fit(examples)
    return TunedEncoder(
        base, tuple(model.coefficients.toArray().tolist()), model.intercept
    )


def compare_encoders(
    labelled: DataFrame, base: Encoder, tuned: Mapping[Flag, Encoder]
) -> DataFrame:
    """Replay each flag's cache over its ``test`` rows with both the ``base`` encoder and its ``tuned`` encoder.

    A cache hit counts as wrong if the cached answer differs from the row's label.
    """
    test_df = labelled.filter(F.col("data_split") == "test").select(
        "flag",
        "feature_text",
        F.explode(F.lit(["base", "tuned"])).alias("encoder"),
        flag_threshold(list(tuned)).alias("threshold"),
        F.concat(time_key(F.col(EVENT_TIME)), number_key(F.col(EVENT_ID))).alias(
            "position"
        ),
        F.col("label").alias("match"),
    )
    namespace = F.to_json(F.struct("flag", "encoder"))
    test_df = test_df.withColumns(
        {"space": namespace, "key": fingerprint(namespace, "feature_text")}
    )
    is_base = F.col("encoder") == "base"
    encoder_filters = [
        (is_base, base),
        *(
            (~is_base & (F.col("flag") == flag.name), encoder)
            for flag, encoder in tuned.items()
        ),
    ]
    encoded = [
        get_first_row_per_key(test_df.filter(condition), "match", "feature_text")
        .withColumn("embedding", embed(F.col("feature_text"), encoder))
        .filter(is_valid_embedding(F.col("embedding"), encoder.dimensions))
        for condition, encoder in encoder_filters
    ]
    metrics = reuse_quality(
        replay_from_empty(test_df, materialize(reduce(DataFrame.union, encoded))),
        "flag",
        "encoder",
    )
    wrong_hit_share = F.coalesce(F.try_divide("wrong_hits", "hits"), F.lit(0.0))
    return metrics.select("*", hit_rate(), wrong_hit_share.alias("wrong_hit_share"))
