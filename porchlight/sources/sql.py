"""Run a user-supplied SQL query against catalog tables and persist the result."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from porchlight.sources.batches import BatchDataset
from porchlight.sources.inputs import load_table


def register_views(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Register input tables as temporary views in this session."""
    for name in table_names:
        load_table(spark, data_dir, name).createOrReplaceTempView(name)


def run_query(
    spark: SparkSession,
    statement: str,
    output_path: str,
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query with ``params`` bound to its ``:name`` markers, write the result to ``output_path`` and return it.

    Malformed and non-query statements raise ``ParseException`` before any data is read.
    """
    # parseQuery rejects trailing semicolons. A misplaced one still fails when the original statement runs.
    spark._jsparkSession.sessionState().sqlParser().parseQuery(
        statement.replace(";", " ")
    )
    result_df = spark.sql(statement, dict(params or {}))
    return BatchDataset(spark, output_path).store(result_df)
