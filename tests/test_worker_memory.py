"""Check that a Python worker's peak memory usage is independent of the total number of vectors."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from porchlight.models.encoders import embed
from porchlight.vectors import leaders, tiles
from porchlight.vectors.options import JoinOptions
from porchlight.vectors.scoring import Block, best_pairs, iter_probe_chunks, to_column
from tests import brute_force

MEMORY_STATS_SCHEMA = (
    StructType().add("held", "long").add("pairs", "long").add("checksum", "long")
)
VECTOR_BYTES = 384 * 4


@pytest.fixture
def allocated():
    """Yield a function that returns the net bytes allocated by Python, NumPy and Arrow since the test started."""
    make_input_batch(0, 1)
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    yield lambda: tracemalloc.get_traced_memory()[
        0
    ] + pa.total_allocated_bytes() - baseline_bytes
    tracemalloc.stop()


def make_input_batch(batch_index, num_rows):
    """Build a record batch of identical vectors in one space, in descending order of position."""
    keys = batch_index * num_rows + np.arange(num_rows)
    columns = {
        "space": ["a"] * num_rows,
        "key": keys,
        "position": -keys,
        "threshold": np.full(num_rows, 0.9),
    }
    return pa.record_batch(
        {**columns, "embedding": to_column(np.ones((num_rows, 384), "f4"))}
    )


def make_wide_vectors_df(spark, count, payload_bytes, num_spaces=1):
    """Build a DataFrame of identical vectors, each with a payload of ``payload_bytes`` bytes."""
    return spark.range(count, numPartitions=2).select(
        (F.col("id") % num_spaces).cast("string").alias("space"),
        F.col("id").alias("key"),
        F.col("id").alias("position"),
        F.lit(0.5).alias("threshold"),
        F.array_repeat(F.lit(1.0).cast("float"), 4).alias("embedding"),
        F.rpad(F.col("id").cast("string"), payload_bytes, "x").alias("match"),
    )


def measure_peak_task_memory(measure_fn, probes_df, targets_df, options, **join_kwargs):
    """Return the maximum of ``measure_fn`` across join tasks, asserting each pair in a space is scored exactly once."""

    def compute_block_stats(probes, targets):
        checksum = (probes.column("key") + 1).sum() * (targets.column("key") + 1).sum()
        return pa.table(
            {
                "held": [measure_fn(probes, targets)],
                "pairs": [len(probes) * len(targets)],
                "checksum": [checksum],
            }
        )

    stats_df = tiles.score_spaces(
        probes_df,
        targets_df,
        tiles.Reducer(compute_block_stats, MEMORY_STATS_SCHEMA),
        options,
        **join_kwargs,
    )
    peak, *pair_totals = stats_df.agg(
        F.max("held"), F.sum("pairs"), F.sum("checksum")
    ).first()
    expected_pairs_df = probes_df.select("space", "key").join(
        targets_df.select("space", "position"), "space"
    )
    assert pair_totals == list(
        expected_pairs_df.agg(
            F.count("*"), F.sum((F.col("key") + 1) * (F.col("position") + 1))
        ).first()
    )
    return peak


def test_tile_does_not_retain_buffers_of_other_tiles(spark):
    def get_root_buffer_size(probes, targets):
        buffer = targets.rows["match"].chunk(0).buffers()[2]
        while buffer.parent is not None:
            buffer = buffer.parent
        return buffer.size

    probes_df = make_wide_vectors_df(spark, 90, 10_000)
    targets_df = make_wide_vectors_df(spark, 1_000, 10_000)
    peak_bytes = measure_peak_task_memory(
        get_root_buffer_size,
        probes_df,
        targets_df,
        JoinOptions(broadcast_rows=10, tile_rows=20),
    )
    assert peak_bytes < 2 * 21 * 10_000


def test_tasks_receive_tiles_in_small_batches(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    probes_df = make_wide_vectors_df(spark, 800 * num_cores, 10_000)
    targets_df = make_wide_vectors_df(spark, 200, 10_000)
    large_batch_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(probes_df).mapInArrow

    def count_if_large(batch):
        large_batch_count.add(int(batch.nbytes > 12 << 20))
        return batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(count_if_large, batches)), schema
        )

    monkeypatch.setattr(type(probes_df), "mapInArrow", instrumented_map_in_arrow)
    peak_rows = measure_peak_task_memory(
        lambda probes, targets: len(probes),
        probes_df,
        targets_df,
        JoinOptions(broadcast_rows=10, tile_rows=200),
    )
    assert peak_rows == 200 and large_batch_count.value == 0


def test_packing_does_not_retain_block_copies(allocated):
    batches = (make_input_batch(batch_index, 500) for batch_index in range(24))
    memory_samples = [
        allocated()
        for _ in tiles._pack_partition(
            4_000, None, tiles.Reducer(None, MEMORY_STATS_SCHEMA), batches
        )
    ]
    assert len(memory_samples) == 3 and max(memory_samples) < 1.5 * 4_000 * VECTOR_BYTES


def test_leader_selection_keeps_one_copy_of_window(allocated, monkeypatch):
    memory_samples = []
    original_leaders_among = leaders._leaders_among
    monkeypatch.setattr(
        leaders,
        "_leaders_among",
        lambda *args: memory_samples.append(allocated())
        or original_leaders_among(*args),
    )
    result = pa.Table.from_batches(
        leaders._select_leaders_from_batches(
            make_input_batch(batch_index, 2_000) for batch_index in range(3)
        )
    )
    assert (
        result["key"].to_pylist() == [5_999]
        and max(memory_samples) < 1.5 * 6_000 * VECTOR_BYTES
    )


@pytest.mark.parametrize("few_probes, spaces", [(False, 1), (True, 1), (False, 3)])
def test_large_broadcast_is_loaded_in_chunks(spark, few_probes, spaces):
    def get_block_bytes(probes, targets):
        return probes.rows.nbytes + targets.rows.nbytes

    input_dfs = make_wide_vectors_df(spark, 50, 10, spaces), make_wide_vectors_df(
        spark, 600, 100_000, spaces
    )
    probes_df, targets_df = input_dfs[::-1] if few_probes else input_dfs
    assert (
        measure_peak_task_memory(
            get_block_bytes, probes_df, targets_df, JoinOptions(), few_probes=few_probes
        )
        < 2 * tiles.BLOCK_BYTES
    )


def test_streamed_batch_is_copied_one_space_at_a_time(allocated):
    batch = pa.table(make_input_batch(0, 4_000)).set_column(
        0, "space", pa.array(list("abcd") * 1_000)
    )
    memory_samples = [
        (space, len(rows), allocated()) for space, rows in tiles._split_by_space(batch)
    ]
    assert [sample[:2] for sample in memory_samples] == [
        (space, 1_000) for space in "abcd"
    ]
    assert max(sample[2] for sample in memory_samples) < 1.75 * 4_000 * VECTOR_BYTES


@pytest.mark.parametrize("count", [1, 30])
def test_small_probe_block_does_not_copy_large_target_block(allocated, count):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(15_000, 6)) @ rng.normal(size=(6, 384))).astype("f4")
    block = Block.of(
        pa.table(
            {"threshold": np.full(len(vectors), 0.8), "embedding": to_column(vectors)}
        )
    )
    baseline_bytes = allocated()
    (chunk,) = iter_probe_chunks(block[:count], block[count:])
    assert allocated() - baseline_bytes < vectors.nbytes / 4
    pairs = best_pairs(*chunk, 1)
    scores = brute_force.cosine_scores(vectors[:count], vectors[count:])
    assert list(zip(*pairs)) == list(
        zip(range(count), scores.argmax(axis=1), scores.max(axis=1))
    )


def test_embed_encodes_in_batches_and_preserves_row_alignment(spark):
    def encode(texts):
        return [[float(text), len(texts)] for text in texts]

    encoder = SimpleNamespace(name="numbers", dimensions=2, load=lambda: encode)
    df = spark.range(12_000, numPartitions=1).withColumn(
        "vector", embed(F.col("id").cast("string"), encoder)
    )
    aligned_count, max_batch_size = df.agg(
        F.count_if(F.col("vector")[0] == F.col("id")), F.max(F.col("vector")[1])
    ).first()
    assert aligned_count == 12_000 and max_batch_size < 2_000
