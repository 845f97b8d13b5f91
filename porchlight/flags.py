"""Flags: the yes/no questions asked about a listing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from porchlight.functions.text import (
    validate_placeholders,
    format_field_lines,
    render_template,
    extract_placeholders,
)

# Flags are compiled into column expressions, so cap their number to limit the size of the query plan.
MAX_FLAGS = 1_000


@dataclass(frozen=True)
class Flag:
    """Configuration for one yes/no question.

    ``fields`` are the columns the cache uses to compare listings, ``threshold`` is the minimum cosine
    similarity for a cache hit, and ``template`` is the prompt template, with ``{column}`` placeholders.
    """

    name: str
    fields: tuple[str, ...]
    threshold: float
    template: str
    enabled: bool = True


def read_flags(configs: DataFrame) -> list[Flag]:
    """Read the flags from a configuration table, in declaration order."""
    rows = configs.orderBy("flag_order", "flag").take(MAX_FLAGS + 1)
    if len(rows) > MAX_FLAGS:
        raise ValueError(f"more than {MAX_FLAGS} flags are configured")
    return [
        Flag(
            name=row.flag,
            fields=tuple(field for field in row.relevant_fields if field is not None),
            threshold=row.similarity_threshold,
            template=row.prompt_template,
            enabled=row.is_enabled,
        )
        for row in rows
    ]


def get_input_columns(flags: Sequence[Flag]) -> set[str]:
    """Return all column names referenced by the flags' fields or prompt templates."""
    return {
        name
        for flag in flags
        for name in (*flag.fields, *extract_placeholders(flag.template))
    }


def validate_templates(flags: Sequence[Flag], schema: StructType) -> None:
    """Raise if a template placeholder refers to a column missing from ``schema``."""
    for flag in flags:
        validate_placeholders(flag.template, schema)


def flag_names(flags: Sequence[Flag]) -> Column:
    """Return the flag names as an array column, in declaration order."""
    return F.array(*[F.lit(flag.name) for flag in flags]).cast("array<string>")


def is_configured(flags: Sequence[Flag]) -> Column:
    """Return whether the row's ``flag`` is one of ``flags``."""
    return F.col("flag").isin([flag.name for flag in flags])


def flag_threshold(flags: Sequence[Flag]) -> Column:
    """Return the similarity threshold for the row's ``flag``, or null for an unknown flag."""
    return _case_by_flag(flags, lambda flag: F.lit(flag.threshold)).cast("double")


def build_flag_table(spark: SparkSession, flags: Sequence[Flag]) -> DataFrame:
    """Build a DataFrame with one row per flag, so that reports can include unused flags."""
    return spark.range(1, numPartitions=1).select(
        F.explode(flag_names(flags)).alias("flag")
    )


def fan_out(listings: DataFrame, flags: Sequence[Flag]) -> DataFrame:
    """Explode to one row per listing and flag, adding ``flag``, ``feature_text``, ``prompt`` and the threshold.

    All flags share one scan, and Spark prunes the text columns that are not selected downstream. A template
    with an unknown placeholder raises here, before any data is read.
    """
    schema = listings.schema
    return listings.withColumn("flag", F.explode(flag_names(flags))).withColumns(
        {
            "feature_text": _case_by_flag(
                flags, lambda flag: format_field_lines(flag.fields, schema)
            ).cast("string"),
            "prompt": _case_by_flag(
                flags, lambda flag: render_template(flag.template, schema)
            ).cast("string"),
            "similarity_threshold": flag_threshold(flags),
        }
    )


def _case_by_flag(
    flags: Sequence[Flag], build_expr: Callable[[Flag], Column]
) -> Column:
    flag_col = F.col("flag")
    case_expr = F.when(F.lit(False), None)
    for flag in flags:
        case_expr = case_expr.when(flag_col == flag.name, build_expr(flag))
    return case_expr
