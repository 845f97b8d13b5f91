"""Order-dependent operators that scale to groups of any size.

A window function processes each group in a single task. These operators instead range-partition the rows
by key and sort order into *slices*, so a large group spans many tasks. Windows are evaluated within each
slice, and only one or two rows per slice are needed to merge the results across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from porchlight.operators.keyed import broadcast_if_small
from porchlight.sources.workspace import materialize

_SLICE_COLUMNS = ("_group", "_slice", "_serial", "_first_serial", "_before_slice")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with a consecutive, 0-based row number within each key."""
    row_number = F.col("_before_slice") + F.col("_serial") - F.col("_first_serial")
    return (
        _with_slice_offsets(df, keys, order, F.lit(1))
        .withColumn(output_col, row_number)
        .drop(*_SLICE_COLUMNS)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the running total of ``value_col`` within each key, excluding the current row."""
    slice_window = Window.partitionBy("_group", "_slice").orderBy("_serial")
    prefix_sum = (
        F.col("_before_slice") + F.sum(value_col).over(slice_window) - F.col(value_col)
    )
    return (
        _with_slice_offsets(df, keys, order, F.col(value_col))
        .withColumn(output_col, prefix_sum)
        .drop(*_SLICE_COLUMNS)
    )


def find_value_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], map_col: str
) -> DataFrame:
    """Find the maximal runs of consecutive equal values (gaps and islands) in several series at once.

    ``map_col`` is a map column from series name to value. Rows are sorted by ascending ``order`` with nulls last.
    The result has ``keys``, ``series``, ``value``, ``length``, ``start`` (the ``order`` columns of the run's
    first row) and ``next_start``, which is null for the last run.
    """
    sliced_df = _slice(df, keys, [F.asc_nulls_last(name) for name in order])
    partial_runs_df = materialize(
        _find_runs_within_slices(sliced_df, keys, order, map_col)
    )
    is_boundary_run = F.col("_opens_slice") | F.col("next_start").isNull()
    merged_df = _merge_runs_across_slices(
        partial_runs_df.filter(is_boundary_run), [*keys, "series"]
    )
    return merged_df.unionByName(
        partial_runs_df.filter(~is_boundary_run).select(*merged_df.columns)
    )


def _slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows, adding ``_slice`` (the partition ID) and ``_serial``.

    ``_serial`` increases with the sort order and is consecutive within a slice. Range bounds are sampled, so the
    result is materialized to give every consumer the same slices.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def _with_slice_offsets(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Slice the rows and add each key's first ``_serial`` in the slice and its total ``amount`` in earlier slices."""
    sliced_df = _slice(df, keys, order).withColumn("_group", F.struct(*keys))
    running_total = F.sum("_amount").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    offsets_df = (
        sliced_df.groupBy("_group", "_slice")
        .agg(F.sum(amount).alias("_amount"), F.min("_serial").alias("_first_serial"))
        .select(
            "_group",
            "_slice",
            "_first_serial",
            (running_total - F.col("_amount")).alias("_before_slice"),
        )
    )
    return sliced_df.join(broadcast_if_small(offsets_df), ["_group", "_slice"])


def _find_runs_within_slices(
    sliced_df: DataFrame, keys: Sequence[str], order: Sequence[str], map_col: str
) -> DataFrame:
    slice_window = Window.partitionBy("_slice", *keys).orderBy("_serial")
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    series_window = Window.partitionBy("_slice", *keys, "series").orderBy("_serial")
    is_first_in_slice = F.col("_previous").isNull()
    run_starts_df = (
        sliced_df.withColumns(
            {
                "_previous": F.lag(map_col).over(slice_window),
                "_end": F.max("_serial").over(unbounded_window) + 1,
            }
        )
        .select(
            "*",
            F.struct(*order).alias("start"),
            F.explode(map_col).alias("series", "value"),
        )
        .filter(
            is_first_in_slice
            | ~F.col("value").eqNullSafe(F.col("_previous")[F.col("series")])
        )
    )
    return run_starts_df.select(
        *keys,
        "series",
        "value",
        "start",
        "_serial",
        is_first_in_slice.alias("_opens_slice"),
        F.lead("start").over(series_window).alias("next_start"),
        (
            F.coalesce(F.lead("_serial").over(series_window), F.col("_end"))
            - F.col("_serial")
        ).alias("length"),
    )


def _merge_runs_across_slices(
    boundary_runs_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge each slice's first run into the previous slice's last run if their values are equal."""
    series_window = Window.partitionBy(*keys).orderBy("_serial")
    continues_run = F.col("_opens_slice") & F.struct("value").eqNullSafe(
        F.lag(F.struct("value")).over(series_window)
    )
    return (
        boundary_runs_df.withColumn(
            "next_start", F.coalesce("next_start", F.lead("start").over(series_window))
        )
        .withColumn("_continues", continues_run)
        .withColumn("_run", F.count_if(~F.col("_continues")).over(series_window))
        .groupBy(*keys, "_run", "value")
        .agg(
            F.sum("length").alias("length"),
            F.min_by("start", "_serial").alias("start"),
            F.max_by("next_start", "_serial").alias("next_start"),
        )
        .drop("_run")
    )
