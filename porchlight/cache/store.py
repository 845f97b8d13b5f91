"""Persistent semantic cache that serves each request from a cached answer or by calling the model."""

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.cache.corrections import CorrectionStore
from porchlight.cache.inputs import get_accepted_requests, get_rejected_requests
from porchlight.flags import Flag, flag_threshold
from porchlight.functions.embeddings import DIMENSIONS, is_valid_embedding
from porchlight.functions.ids import fingerprint, stable_uuid
from porchlight.models.answerers import OFFLINE_MODEL, Model, ask
from porchlight.models.encoders import Encoder, embed
from porchlight.operators.keyed import salted_join
from porchlight.sources.batches import (
    Batch,
    BatchDataset,
    CompactingDataset,
    next_number,
)
from porchlight.sources.files import record_or_validate_settings
from porchlight.sources.workspace import (
    materialize,
    new_temp_path,
    generate_unique_name,
)
from porchlight.vectors.joins import PROBE_COLUMNS, find_top_matches
from porchlight.vectors.leaders import (
    match_as_source,
    with_best_prior_leader,
    find_leaders,
    get_first_row_per_key,
    with_cells,
)
from porchlight.vectors.options import EXACT, JoinOptions

ENTRY_COLUMNS = (
    "entry_id",
    "flag",
    "feature_text",
    "feature_value",
    "written_epoch",
    "embedding",
)
_REQUEST_PAYLOAD_COLUMNS = ("feature_text", "prompt", "embedding")


@dataclass(frozen=True)
class _PendingRun:
    """A run whose misses are stored as ``entries`` but whose decisions have not been computed yet.

    ``points`` holds the distinct embeddings of its ``rows``.
    """

    entries: Batch
    rows: DataFrame
    points: DataFrame
    unmatchable: DataFrame | None


class SemanticCache:
    """A per-flag semantic cache, stored at ``location`` and created on first use.

    A run is equivalent to processing its requests sequentially. A request reuses the answer of the most similar
    entry that meets its flag's threshold, with ties going to the oldest. Otherwise it is a miss: the model is
    called and the answer is cached for all later requests. Hits create no entries, and entries never expire.

    With an ``encoder``, each distinct text is encoded once. Without one, requests must include their embeddings.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        flags: Sequence[Flag],
        *,
        model: Model = OFFLINE_MODEL,
        encoder: Encoder | None = None,
        options: JoinOptions = EXACT,
    ):
        self.flags = flags
        self._model = model
        self._encoder = encoder
        self._options = options
        self._dimensions = encoder.dimensions if encoder else DIMENSIONS
        self._entries = _open_entry_store(spark, location)
        self._corrections = CorrectionStore(spark, location)
        self._decisions = CompactingDataset(spark, f"{location}/decisions")
        self._rejected = CompactingDataset(spark, f"{location}/rejected")
        record_or_validate_settings(
            spark,
            location,
            {"encoder": encoder and encoder.name, "dimensions": self._dimensions},
        )

    def entries(self) -> DataFrame:
        """Return all entries. ``source_request_id`` is the miss that created the entry, or null if it was imported."""
        return self._corrections.applied_to(self._entries.read())

    def decisions(self) -> DataFrame:
        """Return the decisions of all runs, with corrections applied."""
        return self._corrections.applied_to(self._decisions.read(), "source_entry_id")

    def rejected(self) -> DataFrame:
        """Return the rejected requests of all runs with their ``reason``, deduplicated by ``request_id``."""
        return self._rejected.read().dropDuplicates(["request_id"])

    def import_entries(self, entries: DataFrame, batch_name: str = "imported") -> None:
        """Import answered entries once per ``batch_name``. Requires ``ENTRY_COLUMNS`` and a relative ``position``."""
        positioned = entries.withColumn(
            "position", _run_scoped_position(next_number(self._entries.batches()))
        )
        self._entries.add(
            positioned.withColumn("source_request_id", F.lit(None).cast("long")),
            batch_name,
        )

    def serve(self, requests: DataFrame, run_name: str | None = None) -> DataFrame:
        """Validate raw encoded requests, quarantine invalid ones and ``decide`` the rest in ``requested_at`` order."""
        self._rejected.add(get_rejected_requests(requests, self.flags), run_name)
        return self.decide(get_accepted_requests(requests, self.flags), run_name)

    def serve_by_month(self, requests: DataFrame) -> DataFrame:
        """``serve`` the requests that have no decision yet, as one run per calendar month, oldest first.

        Returns the decisions of all runs. Late-arriving requests for a month already served get a separate run.
        """
        spark = requests.sparkSession
        self._rejected.add(get_rejected_requests(requests, self.flags))
        pending = get_accepted_requests(requests, self.flags)
        if self._decisions.batches():
            pending = pending.join(self._decisions.read(), "request_id", "left_anti")
        month_col = F.date_format(F.col("requested_at").cast("date"), "yyyy-MM")
        staging = BatchDataset(spark, new_temp_path(spark, "requests"), ["month"])
        staged = staging.store(pending.withColumn("month", month_col))
        # Run names include a checksum of the request ids, so an interrupted run resumes only if those are unchanged.
        checksums = staged.groupBy("month").agg(
            F.expr("hex(bit_xor(DISTINCT xxhash64(request_id)))")
        )
        # Each month depends only on earlier months' entries, so their decisions can be computed in the background.
        with ThreadPoolExecutor(1) as executor:
            futures = []
            for month, checksum in sorted(checksums.collect()) or [
                ("no_requests", "0")
            ]:
                run = self._store_misses(
                    staged.filter(F.col("month") == month).drop("month"),
                    f"{month}.{checksum}",
                )
                futures.append(executor.submit(self._store_decisions, run))
        for future in futures:
            future.result()
        return self.decisions()

    def decide(self, requests: DataFrame, run_name: str | None = None) -> DataFrame:
        """Resolve each request as a hit or miss, persist the misses and decisions, and return the decisions.

        Requests must have ``request_id``, ``flag``, ``position``, ``feature_text`` and ``prompt``; duplicate
        rows count once. Each decision has the request's id, flag and any extra columns, plus ``feature_value``,
        ``is_cache_hit``, ``similarity_score``, ``answer_source`` (``stored``, ``run`` or ``model``),
        ``source_entry_id`` and ``source_request_id``.

        Retrying an interrupted run with the same ``run_name`` resumes from its stored state and changes no decisions.
        """
        if completed_batch := self._decisions.find(run_name):
            return self._decisions.read([completed_batch])
        return self._store_decisions(
            self._store_misses(requests, run_name or generate_unique_name("run"))
        )

    def _store_misses(self, requests: DataFrame, run_name: str) -> _PendingRun:
        """Find a run's misses, call the model and store the answers, unless a previous attempt already stored them."""
        batches = self._entries.batches()
        run_batch = self._entries.find(run_name)
        run_number = run_batch.number if run_batch else next_number(batches)
        # A retry stores no new misses, so it needs exact search to find every match that the first attempt found.
        options = self._options.exact() if run_batch else self._options
        rows = self._as_rows(requests, run_number)
        points, unmatchable = self._distinct_points(rows)
        unmatched = points = with_cells(points, options)
        if run_number > 1:
            prior_entries = self._targets(batches).filter(
                F.col("position") < _run_prefix(run_number)
            )
            matches = find_top_matches(
                points.select(*PROBE_COLUMNS),
                prior_entries,
                options=options,
                stored=True,
            )
            points = materialize(
                points.join(matches.select("key", match_as_source()), "key", "left")
            )
            unmatched = points.filter(F.col("source").isNull())
        if run_batch is None:
            run_batch = self._entries.add(
                self._new_entries(find_leaders(unmatched, options), unmatchable),
                run_name,
            )
        return _PendingRun(run_batch, rows, points, unmatchable)

    def _store_decisions(self, run: _PendingRun) -> DataFrame:
        rows = run.rows.drop(*_REQUEST_PAYLOAD_COLUMNS).distinct()
        matched = with_best_prior_leader(
            rows, run.points, self._targets([run.entries]), self._options
        )
        if run.unmatchable is not None:
            self_matched = _join_own_entries(
                run.unmatchable.drop(*_REQUEST_PAYLOAD_COLUMNS),
                self._entries.read([run.entries]),
            )
            matched = matched.filter(F.col("source").isNotNull()).unionByName(
                self_matched
            )
        return self._decisions.store(
            _build_decisions(matched, run.entries.number), run.entries.name
        )

    def _as_rows(self, requests: DataFrame, run_number: int) -> DataFrame:
        """Add the columns that :mod:`porchlight.vectors.leaders` expects to the requests."""
        return requests.withColumns(
            {
                "space": F.col("flag"),
                "threshold": flag_threshold(self.flags),
                "position": _run_scoped_position(run_number),
                "key": fingerprint(
                    "flag", "feature_text" if self._encoder else "embedding"
                ),
            }
        )

    def _distinct_points(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the distinct matchable embeddings and the rows, if any, that cannot match even an exact duplicate."""
        if self._encoder:
            points = get_first_row_per_key(rows, "request_id", "feature_text", "prompt")
            points = points.withColumn(
                "embedding", embed(F.col("feature_text"), self._encoder)
            )
        else:
            points = get_first_row_per_key(
                rows, "request_id", *_REQUEST_PAYLOAD_COLUMNS
            )
        points = materialize(points)
        is_matchable = is_valid_embedding(F.col("embedding"), self._dimensions) & (
            F.col("threshold") <= 1
        )
        may_have_unmatchable = self._encoder or any(
            flag.threshold > 1 for flag in self.flags
        )
        if not may_have_unmatchable or points.filter(~is_matchable).isEmpty():
            return points, None
        unmatchable_points = points.filter(~is_matchable).select(
            "key", "embedding", "copies"
        )
        unmatchable = salted_join(
            rows.drop("embedding").distinct(), unmatchable_points, ["key"]
        ).drop("copies")
        return points.filter(is_matchable), unmatchable

    def _new_entries(
        self, leaders: DataFrame, unmatchable: DataFrame | None
    ) -> DataFrame:
        misses = leaders.select(
            F.col("space").alias("flag"),
            "position",
            "request_id",
            *_REQUEST_PAYLOAD_COLUMNS,
        )
        if unmatchable is not None:
            misses = misses.union(unmatchable.select(*misses.columns))
        metadata_cols = {
            "entry_id": stable_uuid(F.concat_ws("/", "position", "flag")),
            "written_epoch": F.lit(time.time()),
            "source_request_id": F.col("request_id"),
        }
        return (
            ask(misses, self._model)
            .withColumns(metadata_cols)
            .select(*ENTRY_COLUMNS, "position", "source_request_id")
        )

    def _targets(self, batches: Sequence[Batch]) -> DataFrame:
        entries = self._corrections.applied_to(self._entries.read(batches))
        valid_entries = entries.filter(
            is_valid_embedding(F.col("embedding"), self._dimensions)
        )
        return valid_entries.select(
            F.col("flag").alias("space"), "position", "embedding", _match_struct()
        )


def read_cache_entries(spark: SparkSession, location: str) -> DataFrame:
    """Read ``SemanticCache.entries`` for the cache at ``location`` without needing its flags or encoder."""
    return CorrectionStore(spark, location).applied_to(
        _open_entry_store(spark, location).read()
    )


def _open_entry_store(spark: SparkSession, location: str) -> CompactingDataset:
    return CompactingDataset(spark, f"{location}/entries", ["flag"])


def _run_prefix(run_number: int) -> str:
    return f"{run_number:010d}"


def _run_scoped_position(run_number: int) -> Column:
    """Prefix ``position`` with the run number so that it sorts after all earlier runs."""
    return F.concat(F.lit(_run_prefix(run_number)), F.col("position"))


def _match_struct() -> Column:
    return F.struct("entry_id", "source_request_id", "feature_value").alias("match")


def _join_own_entries(rows: DataFrame, entries: DataFrame) -> DataFrame:
    self_matches = entries.select(
        "flag", "position", F.lit(1.0).alias("score"), _match_struct()
    )
    return rows.join(
        self_matches.select("flag", "position", match_as_source()), ["flag", "position"]
    )


def _build_decisions(matched: DataFrame, run_number: int) -> DataFrame:
    source_position = F.col("source.position")
    is_hit = source_position != F.col("position")
    decision_cols = {
        "feature_value": F.col("source.match.feature_value"),
        "is_cache_hit": is_hit,
        "similarity_score": F.col("source.score"),
        "answer_source": F.when(~is_hit, "model")
        .when(source_position < _run_prefix(run_number), "stored")
        .otherwise("run"),
        "source_entry_id": F.col("source.match.entry_id"),
        "source_request_id": F.col("source.match.source_request_id"),
    }
    return matched.withColumns(decision_cols).drop(
        "space", "threshold", "position", "key", "source"
    )
