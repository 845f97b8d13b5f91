"""Top-k similarity joins.

*Probes* have ``space``, ``key``, ``threshold`` and ``embedding``; the key is unique across all probes.
*Targets* have ``space``, ``position``, ``embedding`` and a ``match`` payload. Ties are broken by lowest
position. All embeddings must be valid. A *match row* has ``key``, ``score``, ``position`` and ``match``.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from porchlight.operators.keyed import first_per_key
from porchlight.sources.workspace import materialize
from porchlight.vectors.cells import partition_into_cells
from porchlight.vectors.options import EXACT, JoinOptions
from porchlight.vectors.scoring import (
    Block,
    Pairs,
    best_pairs,
    best_pairs_bidirectional,
    best_visited_pairs,
    kth_best_scores_within,
)
from porchlight.vectors.tiles import Reducer, score_spaces

PROBE_COLUMNS = ("space", "key", "threshold", "embedding")
NO_THRESHOLD = -1.0


def find_top_matches(
    probes: DataFrame,
    targets: DataFrame,
    count: int = 1,
    options: JoinOptions = EXACT,
    *,
    few_probes: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Return match rows, with ``result_rank``, for the top ``count`` targets that meet each probe's threshold.

    An exact join scores every probe against every target in its space. An approximate join partitions the targets
    into cells and searches only each probe's nearest cells. See ``score_spaces`` for the keyword-only arguments.
    """
    if options.search:
        cells, assigned_targets = partition_into_cells(
            targets if stored else materialize(targets), options.search
        )
        routed_probes = cells.route(
            assigned_targets if probes is targets else probes, options.search, count
        )
        return find_top_matches_in_cells(
            routed_probes, assigned_targets, count, options, few_probes=few_probes
        )
    reducer = make_pair_reducer(probes, targets, partial(best_pairs, count=count))
    if probes is targets:
        reducer = replace(
            reducer,
            prepare=partial(_tighten_thresholds, count),
            reduce_both=partial(_match_bidirectionally, count),
        )
    return _rank_matches(
        score_spaces(
            probes, targets, reducer, options, few_probes=few_probes, stored=stored
        ),
        count,
    )


def find_top_matches_in_cells(
    routed_probes: DataFrame,
    assigned_targets: DataFrame,
    count: int,
    options: JoinOptions,
    *,
    few_probes: bool = False,
) -> DataFrame:
    """Like ``find_top_matches``, for materialized probes with ``visits`` and materialized targets with ``cell``."""
    reducer = replace(
        make_pair_reducer(
            routed_probes, assigned_targets, partial(best_visited_pairs, count=count)
        ),
        by_cell=True,
    )
    return _rank_matches(
        score_spaces(
            routed_probes,
            assigned_targets,
            reducer,
            options,
            few_probes=few_probes,
            stored=True,
        ),
        count,
    )


def make_pair_reducer(
    probes: DataFrame, targets: DataFrame, select_pairs: Callable[[Block, Block], Pairs]
) -> Reducer:
    """Build a reducer that emits the pairs returned by ``select_pairs`` as match rows."""
    score_field = StructField("score", DoubleType())
    schema = StructType(
        [
            probes.schema["key"],
            score_field,
            targets.schema["position"],
            targets.schema["match"],
        ]
    )
    return Reducer(
        lambda probe_block, target_block: _build_match_rows(
            probe_block, target_block, select_pairs(probe_block, target_block)
        ),
        schema.toNullable(),
    )


def _build_match_rows(probes: Block, targets: Block, pairs: Pairs) -> pa.Table:
    target_columns = {
        name: targets.rows[name].take(pairs.target) for name in ("position", "match")
    }
    return pa.table(
        {
            "key": probes.rows["key"].take(pairs.probe),
            "score": pairs.score,
            **target_columns,
        }
    )


def _tighten_thresholds(count: int, vectors: pa.Table) -> pa.Table:
    """Raise each vector's threshold to the ``count``-th best score within its own block.

    Lower-scoring matches from other blocks cannot reach the top ``count``, so they are safe to prune.
    """
    kth_best_scores = kth_best_scores_within(Block.of(vectors), count)
    return vectors.drop_columns("threshold").append_column(
        "threshold", pa.array(kth_best_scores)
    )


def _match_bidirectionally(count: int, left: Block, right: Block) -> pa.Table:
    forward_pairs, reverse_pairs = best_pairs_bidirectional(left, right, count)
    return pa.concat_tables(
        [
            _build_match_rows(left, right, forward_pairs),
            _build_match_rows(right, left, reverse_pairs),
        ]
    )


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    return first_per_key(
        matches, ["key"], [F.desc("score"), "position"], count, "result_rank"
    )
