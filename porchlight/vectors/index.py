"""A persisted inverted-file (IVF) index. Each query reads and scores only its nearest cells."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.columns import PLATFORM_ID
from porchlight.sources.batches import BatchDataset
from porchlight.sources.workspace import materialize
from porchlight.vectors.cells import (
    EMPTY_CELLS,
    Cells,
    scope_to_assigned_cell,
    partition_into_cells,
    explode_probed_cells,
)
from porchlight.vectors.joins import find_top_matches_in_cells
from porchlight.vectors.neighbors import (
    DEFAULT_TOP_K,
    to_probes,
    format_results,
    to_targets,
)
from porchlight.vectors.options import CellSearchOptions, JoinOptions
from porchlight.vectors.scoring import to_column, to_matrix

# Queries are phrased differently from listings, so their matches are scattered and many small cells give the best recall.
FINE_CELL_OPTIONS = JoinOptions(CellSearchOptions(cell_factor=8, visit_factor=5))

_CELLS_SCHEMA = "cell long, center array<float>, size long"


@dataclass(frozen=True)
class SearchIndex:
    """An index at ``location``, with listings sorted by cell under ``entries`` and cell metadata under ``cells``."""

    spark: SparkSession
    location: str
    options: JoinOptions = FINE_CELL_OPTIONS

    def build(self, entries: DataFrame) -> None:
        """Index the entries. Any previous index is replaced only once the new one is complete."""
        cells, assigned_entries = partition_into_cells(
            materialize(to_targets(entries, PLATFORM_ID)), self.options.search
        )
        cell_metadata = pa.table(
            {
                "cell": range(len(cells)),
                "center": to_column(cells.centers),
                "size": cells.sizes,
            }
        )
        entries_batch = self._folder("entries").add(
            assigned_entries.repartitionByRange(
                "cell", "position"
            ).sortWithinPartitions("cell")
        )
        self._folder("cells").add(
            self.spark.createDataFrame(cell_metadata, _CELLS_SCHEMA).coalesce(1),
            entries_batch.name,
        )

    def search(self, queries: DataFrame, count: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the approximate top ``count`` listings for each ``query_id``, with exact scores."""
        matches = find_top_matches_in_cells(
            *self._visited(queries, count), count, self.options, few_probes=True
        )
        return format_results(matches, "query_id")

    def candidates(
        self, queries: DataFrame, count: int = DEFAULT_TOP_K
    ) -> tuple[DataFrame, DataFrame]:
        """Return the queries and the entries in their probed cells. Only rows with the same ``space`` are scored."""
        probes, entries = self._visited(queries, count)
        return explode_probed_cells(probes), scope_to_assigned_cell(entries)

    def _visited(self, queries: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
        """Return one probe per query, with its ``visits``, and the entries in those cells."""
        latest_batches = self._folder("cells").batches()[-1:]
        cell_metadata = (
            self._folder("cells").read(latest_batches).toArrow().sort_by("cell")
        )
        cells = (
            Cells(to_matrix(cell_metadata["center"]), cell_metadata["size"].to_numpy())
            if len(cell_metadata)
            else EMPTY_CELLS
        )
        entries = self._folder("entries").read(
            [self._folder("entries").find(latest_batches[0].name)]
        )
        probes = cells.route(
            to_probes(queries, "query_id"), self.options.search, min_members=count
        )
        probed_cell_ids = [
            row[0] for row in probes.select(F.explode("visits")).distinct().collect()
        ]
        return probes, entries.filter(F.col("cell").isin(probed_cell_ids))

    def _folder(self, name: str) -> BatchDataset:
        return BatchDataset(self.spark, f"{self.location}/{name}")
