"""Configuration shared by the similarity joins."""

import math
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class CellSearchOptions:
    """How many cells an approximate search creates and probes. The same formulas apply at every dataset size.

    Attributes:
        cell_factor: ``n`` targets are partitioned into ``cell_factor * sqrt(n)`` cells.
        visit_factor: Each probe searches the nearest ``visit_factor * sqrt(c)`` of ``c`` cells. Increase for higher recall.
    """

    cell_factor: float = 1.0
    visit_factor: float = 2.0

    def cells(self, num_targets: int) -> int:
        """Return the number of cells to create for ``num_targets`` targets."""
        return math.ceil(self.cell_factor * math.sqrt(num_targets))

    def visits(self, num_cells: int) -> int:
        """Return the number of cells to search per probe."""
        return math.ceil(self.visit_factor * math.sqrt(num_cells))


@dataclass(frozen=True)
class JoinOptions:
    """Similarity join settings. ``search`` affects the result; the three row limits only affect the execution plan.

    Attributes:
        search: Cell settings for an approximate join, or None for an exact join.
        broadcast_rows: Maximum number of vectors to broadcast. At 384 dimensions, 50,000 vectors take 77 MB.
        tile_rows: Maximum number of vectors per side that a task scores at once when neither side is broadcast.
        head_rows: Maximum number of vectors that a single task resolves in order during leader clustering.
    """

    search: CellSearchOptions | None = None
    broadcast_rows: int = 50_000
    tile_rows: int = 50_000
    head_rows: int = 20_000

    def exact(self) -> "JoinOptions":
        """Return a copy configured for an exact join, with the same row limits."""
        return replace(self, search=None)


EXACT = JoinOptions()
APPROXIMATE = JoinOptions(CellSearchOptions())
