"""Entity resolution: group a feed's listings that refer to the same home across relisting and renumbering."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.columns import CURRENT_KEY, FEED, FEED_ID, PLATFORM_ID, VERSION_KEY
from porchlight.functions.ordering import text_key
from porchlight.operators.keyed import salted_join
from porchlight.sources.workspace import as_written_table, materialize

EDGES_PER_TASK = 500_000


def identity_groups(history: DataFrame) -> DataFrame:
    """Return each listing with its ``group_id`` (the smallest platform ID in the group) and ``group_size``.

    Listings in the same feed are linked if they ever shared a feed-assigned ID. Links are transitive.
    """
    # Prefixing the feed makes a listing's ID globally unique while preserving its sort order within the feed.
    feed_prefix = text_key(F.col(FEED))
    ids_df = history.select(*VERSION_KEY, FEED_ID).dropna(subset=VERSION_KEY).distinct()
    ids_df = materialize(ids_df.withColumn("node", F.concat(feed_prefix, PLATFORM_ID)))
    non_null_ids_df = ids_df.filter(F.col(FEED_ID).isNotNull())
    # Link the nodes that share an ID to the smallest of them, which needs one edge per node instead of one per pair.
    min_nodes_df = non_null_ids_df.groupBy(*CURRENT_KEY).agg(
        F.min("node").alias("other"), F.count("*").alias("copies")
    )
    edges = salted_join(
        non_null_ids_df, min_nodes_df.filter(F.col("copies") > 1), CURRENT_KEY
    ).select("node", "other")
    group_id = F.substr(F.coalesce("component", "node"), F.length(feed_prefix) + 1)
    return (
        ids_df.drop(FEED_ID)
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select(
            *VERSION_KEY,
            group_id.alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an edge list with columns ``(node, other)``.

    Returns each linked ``node`` with its ``component`` (the component's smallest node) and the component ``size``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The number of iterations is polylogarithmic and the edge count never grows. Each
    iteration starts with path compression within each batch of edges, which needs no shuffle.
    """
    edges = as_written_table(edges)
    # Limit the task count: edge lists are often far smaller than the data the session is tuned for,
    # and each iteration has many stages.
    num_tasks = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // EDGES_PER_TASK,
    )
    while True:
        compressed_edges = edges.coalesce(num_tasks).mapInArrow(
            _compress_paths, edges.schema
        )
        edges = as_written_table(compressed_edges.distinct().coalesce(num_tasks))
        if _is_star_forest(edges, num_tasks):
            break
        edges = _small_star(
            materialize(_large_star(edges, num_tasks).coalesce(num_tasks)), num_tasks
        )
    sizes_df = (
        edges.groupBy("other").agg(F.count("*").alias("copies")).coalesce(num_tasks)
    )
    roots_df = sizes_df.withColumn("node", F.col("other"))
    members_df = salted_join(edges, sizes_df, ["other"]).unionByName(roots_df)
    return members_df.select(
        "node", F.col("other").alias("component"), (F.col("copies") + 1).alias("size")
    )


def _compress_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch, linking every node directly to the smallest node reachable within the batch."""
    for batch in batches:
        nodes = pa.concat_arrays(batch.columns).unique().sort()
        endpoints = np.stack([pc.index_in(column, nodes) for column in batch.columns])
        parent = np.arange(len(nodes))
        while ((roots := parent[endpoints])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(non_roots), "other": nodes.take(parent[non_roots])}
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _find_min_neighbors(edges: DataFrame, num_tasks: int) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("other").alias("smallest"), F.count("*").alias("copies"))
        .coalesce(num_tasks)
    )


def _is_star_forest(edges: DataFrame, num_tasks: int) -> bool:
    """Return whether every node with a smaller neighbor has exactly one neighbor."""
    min_neighbors_df = _find_min_neighbors(_symmetrize_edges(edges), num_tasks)
    return min_neighbors_df.filter(
        (F.col("smallest") < F.col("node")) & (F.col("copies") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame, num_tasks: int) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    min_neighbors_df = _find_min_neighbors(
        _symmetrize_edges(edges), num_tasks
    ).withColumnRenamed("node", "other")
    return salted_join(edges, min_neighbors_df, ["other"]).select(
        "node", F.least("other", "smallest").alias("other")
    )


def _small_star(edges: DataFrame, num_tasks: int) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    joined_df = salted_join(edges, _find_min_neighbors(edges, num_tasks), ["node"])
    return joined_df.select(source_node.alias("node"), F.col("smallest").alias("other"))
