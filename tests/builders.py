"""Synthetic test data builders and fake model clients."""

import sys
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from porchlight.flags import Flag
from porchlight.models.answerers import ChatModel, KeywordClient
from porchlight.streaming.arrivals import SCHEMAS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOORMAN_FLAG = Flag(
    "has_doorman",
    ("security_features",),
    0.95,
    "Is there a doorman? {security_features}",
)
PETS_FLAG = Flag("pets_allowed", ("pet_policy",), 0.8, "May I keep a pet? {pet_policy}")
ENTRY_SCHEMA = """
    entry_id string, flag string, feature_text string, feature_value boolean, written_epoch double,
    embedding array<float>
"""


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def april(day):
    """Return midnight on the given day of April 2024. The cutoff is day 10."""
    return day and datetime(2024, 4, 1) + timedelta(days=day - 1)


def make_version(
    event_id,
    listing,
    day=12,
    status="ACTIVE",
    *,
    loaded=12,
    feed="f",
    security=("Intercom",),
    **overrides,
):
    """Build a listing version. The feed-assigned ID defaults to the lowercased platform ID."""
    return {
        "event_id": event_id,
        "lp_provider_id": feed,
        "lp_listing_id": listing,
        "listing_id": listing and listing.lower(),
        "lp_listing_status": status,
        "event_modification_timestamp": april(day),
        "lp_processed_timestamp": april(loaded),
        "security_features": security,
        **overrides,
    }


def make_history_df(spark, versions):
    return make_df(spark, "listing_versions", versions)


def random_versions(seed, count=300):
    """Generate versions with many ties, nulls, duplicates and shared IDs. One hot key holds a third of the rows."""
    choice = np.random.default_rng(seed).choice
    versions = [
        make_version(
            event_id,
            "HOT" if event_id % 3 == 0 else choice([None, *"ABCDEFGHIJKLMNOPQRSTUVWX"]),
            choice([None, 9, 10, 11, 12, 40, 70]),
            choice([None, "ACTIVE", "ACTIVE", "ACTIVE", "active", "CLOSED"]),
            loaded=choice([None, 12, 13]),
            feed=choice([None, "f", "f", "0042", "a b/c"]),
            security=[None, [], [None], ["24/7 Doorman"], ["Intercom", "Gate"]][
                choice(5)
            ],
            listing_id=choice([None, *"abcdefghijklmnop"]),
        )
        for event_id in range(count)
    ]
    return versions + versions[::7]


def vector_at_angle(degrees, length=1.0):
    """Return a 384-dimensional vector in a fixed plane, so cosine similarity depends only on the angles."""
    radians = np.radians(degrees)
    return [length * np.cos(radians), length * np.sin(radians)] + [0.0] * 382


def clustered_vectors(seed, count, dimensions=384, num_clusters=12, spread=0.35):
    """Generate clustered vectors with varying norms. About a third are duplicates of one vector."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(num_clusters, 8))
    latent = centers[rng.integers(num_clusters, size=count)] + spread * rng.normal(
        size=(count, 8)
    )
    vectors = (
        latent @ rng.normal(size=(8, dimensions)) * rng.uniform(0.5, 2, size=(count, 1))
    )
    vectors[rng.random(count) < 1 / 3] = vectors[0]
    return vectors.astype(np.float32).tolist()


def make_request(
    request_id, embedding, text="no words of note", flag=DOORMAN_FLAG.name, day=None
):
    return {
        "request_id": request_id,
        "flag": flag,
        "requested_at": april(day or 1),
        "feature_text": text,
        "embedding": embedding,
    }


@dataclass(frozen=True)
class RecordingClient:
    """Keyword-based fake client that records each call in a file. Raises on prompts containing ``fails_on``."""

    folder: Path
    fails_on: str | None = None

    def complete(self, prompt, max_tokens):
        if self.fails_on and self.fails_on in prompt:
            raise ConnectionError("the model is unreachable")
        (self.folder / f"{uuid.uuid4().hex}.call").write_text(prompt)
        return KeywordClient().complete(prompt, max_tokens)

    def model(self):
        return ChatModel(lambda: self, max_concurrent_calls=2)

    def calls(self):
        return sorted(path.read_text() for path in self.folder.glob("*.call"))
