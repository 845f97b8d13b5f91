"""Nearest-neighbor search over a vector collection.

*Entries* have an ID column and a valid ``embedding``. Results are ranked by descending ``score``, with ties
broken by lowest ID. A query with an invalid embedding returns no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.columns import FEED, PLATFORM_ID, TAGS
from porchlight.functions.embeddings import DIMENSIONS, is_valid_embedding
from porchlight.functions.ids import fingerprint
from porchlight.operators.keyed import first_per_key, filter_by_keys, salted_join
from porchlight.sources.workspace import materialize
from porchlight.vectors.cells import partition_into_cells
from porchlight.vectors.joins import NO_THRESHOLD, find_top_matches
from porchlight.vectors.options import EXACT, CellSearchOptions, JoinOptions

DEFAULT_TOP_K = 5
_NEIGHBOR_CELL_SEARCH = CellSearchOptions(cell_factor=0.25)


def to_probes(
    queries: DataFrame,
    key_col: str,
    dimensions: int = DIMENSIONS,
    space: Column | str = "",
) -> DataFrame:
    """Convert queries with a valid embedding to probes with no similarity threshold."""
    return queries.filter(is_valid_embedding(F.col("embedding"), dimensions)).select(
        F.lit(space).alias("space"),
        F.col(key_col).alias("key"),
        F.lit(NO_THRESHOLD).alias("threshold"),
        "embedding",
    )


def to_targets(
    entries: DataFrame, id_col: str, *payload_cols: str, space: Column | str = ""
) -> DataFrame:
    """Convert entries to targets whose ``match`` struct holds ``id_col`` and ``payload_cols``."""
    return entries.select(
        F.lit(space).alias("space"),
        F.col(id_col).alias("position"),
        "embedding",
        F.struct(id_col, *payload_cols).alias("match"),
    )


def get_top_results(
    probes: DataFrame,
    targets: DataFrame,
    key_col: str,
    count: int = DEFAULT_TOP_K,
    options: JoinOptions = EXACT,
) -> DataFrame:
    """Return the top ``count`` targets per probe as ``key_col``, ``result_rank``, the match fields and ``score``."""
    return format_results(
        find_top_matches(probes, targets, count, options, few_probes=True), key_col
    )


def format_results(matches: DataFrame, key_col: str) -> DataFrame:
    """Project ranked match rows to the output schema of ``get_top_results``."""
    return matches.select(
        F.col("key").alias(key_col), "result_rank", "match.*", "score"
    )


def search(
    queries: DataFrame,
    entries: DataFrame,
    count: int = DEFAULT_TOP_K,
    options: JoinOptions = EXACT,
) -> DataFrame:
    """Return the ``count`` nearest listings for each ``query_id``."""
    return get_top_results(
        to_probes(queries, "query_id"),
        to_targets(entries, PLATFORM_ID),
        "query_id",
        count,
        options,
    )


def search_with_filters(
    queries: DataFrame,
    entries: DataFrame,
    tagged_listings: DataFrame,
    count: int = DEFAULT_TOP_K,
    options: JoinOptions = EXACT,
) -> DataFrame:
    """Return the nearest listings with a row in ``tagged_listings`` that matches the query's feed and ``required_tag``.

    Each combination of filters gets its own space, so filters are applied before top-k selection.
    """
    space = F.to_json(F.struct(FEED, "required_tag"))
    no_filter = F.array(F.lit(None).cast("string"))
    probes = to_probes(queries, "query_id", space=space)
    listing_spaces = (
        tagged_listings.withColumn(
            FEED, F.explode(F.array_append(no_filter, F.col(FEED)))
        )
        .withColumn(
            "required_tag", F.explode(F.concat(no_filter, F.coalesce(TAGS, F.array())))
        )
        .select(space.alias("space"), PLATFORM_ID)
    )
    eligible_listings = filter_by_keys(listing_spaces, probes, ["space"]).distinct()
    targets = to_targets(
        entries.join(eligible_listings, PLATFORM_ID), PLATFORM_ID, space=F.col("space")
    )
    return get_top_results(probes, targets, "query_id", count, options)


def find_nearest_neighbors(
    entries: DataFrame,
    id_col: str,
    count: int = DEFAULT_TOP_K,
    options: JoinOptions = EXACT,
) -> DataFrame:
    """Return the ``count`` nearest other entries for each entry, with ``result_rank``, ``neighbor_id`` and ``score``.

    Identical vectors are deduplicated before scoring. Since ties are broken by lowest ID, only the first
    ``count + 1`` entries that share a vector can be neighbors, so further duplicates add no scoring work.
    """
    keyed_entries = materialize(
        entries.select(id_col, "embedding", fingerprint("embedding").alias("key"))
    )
    distinct_vectors = materialize(
        first_per_key(keyed_entries, ["key"], [id_col], count + 1, "_copy")
        .groupBy("key")
        .agg(
            F.first("embedding").alias("embedding"),
            F.collect_list(id_col).alias("match"),
        )
        .withColumns(
            {
                "space": F.lit(""),
                "threshold": F.lit(NO_THRESHOLD),
                "position": F.array_min("match"),
            }
        )
    )
    if not options.search and distinct_vectors.count() > options.broadcast_rows:
        # The join stays exact. Clustering puts similar vectors in one block, whose top scores prune most other pairs.
        _, distinct_vectors = partition_into_cells(
            distinct_vectors, _NEIGHBOR_CELL_SEARCH
        )
    neighbor_struct = F.struct((-F.col("score")).alias("rank"), "neighbor_id", "score")
    neighbors_by_key = (
        find_top_matches(
            distinct_vectors, distinct_vectors, count + 1, options, stored=True
        )
        .withColumn("neighbor_id", F.explode("match"))
        .groupBy("key")
        .agg(
            F.slice(F.sort_array(F.collect_list(neighbor_struct)), 1, count + 1).alias(
                "closest"
            )
        )
    )
    key_counts = keyed_entries.groupBy("key").agg(F.count("*").alias("copies"))
    neighbors_excluding_self = F.slice(
        F.filter("closest", lambda neighbor: neighbor["neighbor_id"] != F.col(id_col)),
        1,
        count,
    )
    return (
        salted_join(
            keyed_entries.drop("embedding"), neighbors_by_key, ["key"], sizes=key_counts
        )
        .select(id_col, F.posexplode(neighbors_excluding_self))
        .select(
            id_col,
            (F.col("pos") + 1).alias("result_rank"),
            "col.neighbor_id",
            "col.score",
        )
    )
