"""Persist intermediate results to the cluster's shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from porchlight.sources.files import qualify_location

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="porchlight-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def generate_unique_name(prefix: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, fully qualified path under the shared directory."""
    return qualify_location(
        spark, f"{get_shared_folder(spark)}/{generate_unique_name(prefix)}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to reliable storage and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def as_written_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write to Parquet and read it back. Use this in iterative algorithms.

    A checkpoint inherits its plan's size estimate. The joins in each iteration would multiply that estimate
    until query planning takes longer than execution. Parquet files report their actual size.
    """
    spark = rows.sparkSession
    temp_path = new_temp_path(spark, "intermediate")
    rows.write.parquet(temp_path)
    return spark.read.schema(rows.schema).parquet(temp_path)
