"""The merge-on-read table of service requests: one row per key, modified only by upsert.

Parquet cannot update rows in place, and a full rewrite for each daily batch would be too expensive. An
upsert therefore writes only its batch, and a ``Snapshot`` merges the pending batches with the base at read
time. Periodic compaction merges them into the base permanently, rewriting only the affected week partitions.
"""

import logging
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.rules import is_loadable
from curbside.functions.times import week_start_date
from curbside.operators.ordering import keep_latest_per_key
from curbside.schema import DAY_COLUMN, KEY, TABLE_COLUMNS
from curbside.storage import files
from curbside.storage.base import (
    VERSIONED_COLUMNS,
    buckets_for,
    repartition_by_week_and_bucket,
    with_created_day,
    write_base,
)
from curbside.storage.journal import CommitLog
from curbside.storage.naming import register_in_catalog
from curbside.storage.scratch import write_with_metrics
from curbside.storage.snapshot import Batch, Snapshot, TableState, version

log = logging.getLogger(__name__)

MAX_PENDING_BATCHES = 32
# Above this row count, the keys exceed the default broadcast threshold.
MAX_PENDING_ROWS = 4_000_000

_MISSING_FIELDS_ERROR = (
    "Rows without unique_key or created_date cannot be stored; the table is unchanged."
)


def staged_to_changes(staged_df: DataFrame) -> DataFrame:
    """Convert cleaned rows with ``run_id`` and ``staged_at`` to versioned rows, deduplicated by run and key."""
    run_version = version(page_id="0", position="0")
    deduped_df = keep_latest_per_key(
        staged_df, [KEY, "run_id"], ["staged_at"]
    ).withColumnRenamed("staged_at", "loaded_at")
    return deduped_df.withColumns(
        {"version": run_version, "first_version": run_version}
    )


class RequestTable:
    """The service request table stored in a folder. Supports a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._journal = CommitLog(spark, f"{folder}/_commits")

    def create(self, adopt: str | None = None) -> "RequestTable":
        """Create the table if it does not exist.

        ``adopt`` is the path of external Parquet data with the table's columns and one row per key. It is used
        in place as the initial base and is never modified; ``lay_out`` or the first compaction copies it.
        """
        if self._journal.is_empty():
            self._journal.add(0, asdict(TableState(adopted=adopt)))
        return self

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        record = self._journal.latest()
        if record is None:
            raise FileNotFoundError(f"There is no table in {self.folder}.")
        return self._at(
            TableState(
                **record | {"waiting": [Batch(**batch) for batch in record["waiting"]]}
            )
        )

    def read(self) -> DataFrame:
        """Return one row per key, with the twelve fields and ``loaded_at``."""
        return self.snapshot().read()

    def upsert(self, staged_df: DataFrame) -> int:
        """Atomically upsert cleaned rows with ``run_id`` and ``staged_at``; return the deduplicated row count."""
        batch = self.write(staged_to_changes(staged_df))
        self.commit(batch)
        log.info("Upserted %s rows of runs %s.", batch.rows, batch.runs)
        return batch.rows

    def write(self, changes_df: DataFrame) -> Batch:
        """Write versioned rows, one per run and key, as a batch that stays invisible until ``commit``."""
        batch_name = files.unique_name("batch")
        batch_df = changes_df.select(*VERSIONED_COLUMNS, "run_id")
        metric_exprs = F.collect_set("run_id").alias("runs"), F.count_if(
            ~is_loadable()
        ).alias("incomplete")
        metrics = write_with_metrics(
            batch_df, f"{self.folder}/{batch_name}", *metric_exprs
        )
        if metrics["incomplete"]:
            raise ValueError(_MISSING_FIELDS_ERROR)
        return Batch(batch_name, sorted(metrics["runs"]), metrics["rows"])

    def commit(self, batch: Batch) -> None:
        """Atomically make the listed runs of a written batch visible, in addition to any already committed."""
        if not batch.runs:
            return
        state = self.snapshot().state
        pending_by_name = {pending.name: pending for pending in state.waiting}
        committed_runs = pending_by_name.get(batch.name, batch).runs
        pending_by_name[batch.name] = replace(
            batch, runs=sorted({*committed_runs, *batch.runs})
        )
        self._commit(replace(state, waiting=list(pending_by_name.values())))

    def lay_out(self, verify: bool = False) -> None:
        """Copy adopted data into the table's own layout. With ``verify``, commit only if the checksums match."""
        state = self.snapshot().state
        if not state.adopted:
            return
        source = self._at(state.waiting_only([]))
        daily_stats = _validate_and_count_by_day(
            with_created_day(source.read_versioned())
        )
        new_state = replace(
            state,
            adopted=None,
            buckets=buckets_for(sum(stats.rows for stats in daily_stats)),
        )
        new_state = self._add_weeks(
            new_state, source.read_in_buckets(new_state.buckets), daily_stats
        )
        if verify and _checksum(source) != _checksum(
            self._at(new_state.waiting_only([]))
        ):
            raise ValueError(
                f"The copy differs from {state.adopted}; the table is unchanged."
            )
        self._commit(new_state)

    def expose(self, view_name: str) -> None:
        """Register the table as a catalog view for SQL queries. Every later commit updates the view."""
        self.lay_out(verify=True)
        new_state = self._with_overlay(replace(self.snapshot().state, name=view_name))
        # Register the view before committing, so that a name the catalog rejects is never recorded.
        register_in_catalog(self._at(new_state))
        self._journal.add(new_state.number + 1, asdict(new_state))

    def restore(self, df: DataFrame, expected_rows: int = 0) -> None:
        """Overwrite the table with versioned rows, committing only if the written copy has no duplicate keys."""
        state = self.snapshot().state
        empty_state = TableState(
            state.number, buckets=buckets_for(expected_rows), name=state.name
        )
        self._commit(
            self._add_weeks(
                empty_state,
                repartition_by_week_and_bucket(df, empty_state.buckets),
                check_keys=True,
            )
        )

    def compact(self, through_run: int | None = None) -> None:
        """Merge pending runs into the base, up to and including ``through_run``, or all of them by default."""
        state = self.snapshot().state
        run_ids = {
            run_id
            for run_id in state.waiting_runs
            if through_run is None or run_id <= through_run
        }
        if not run_ids:
            return
        compaction_state = state.waiting_only(run_ids)
        base_count = (
            self._at(state.waiting_only([])).read().count()
            if state.adopted
            else sum(state.days.values())
        )
        num_buckets = buckets_for(base_count + compaction_state.waiting_rows)
        if state.weeks and num_buckets < 4 * state.buckets:
            num_buckets = state.buckets
            weeks_to_rewrite = self._at(compaction_state).touched_weeks()
        else:
            # The table is not bucketed yet or has outgrown its bucket count, so rewrite all of it.
            weeks_to_rewrite = set(state.weeks)

        merged_df = self._at(
            compaction_state.weeks_only(weeks_to_rewrite)
        ).read_in_buckets(num_buckets)
        remaining_state = state.weeks_only(
            set(state.weeks) - weeks_to_rewrite
        ).waiting_only(set(state.waiting_runs) - run_ids)
        self._commit(
            self._add_weeks(
                replace(remaining_state, adopted=None, buckets=num_buckets), merged_df
            )
        )

    def compact_if_due(
        self,
        max_waiting_batches: int = MAX_PENDING_BATCHES,
        max_waiting_rows: int = MAX_PENDING_ROWS,
    ) -> None:
        """Compact if the pending batches or rows exceed their limit, since merging them slows every read."""
        state = self.snapshot().state
        if (
            len(state.waiting) > max_waiting_batches
            or state.waiting_rows > max_waiting_rows
        ):
            self.compact()

    def obsolete(self) -> list[str]:
        """List the folders the current state doesn't reference, for a retention policy to expire between jobs."""
        state = self.snapshot().state
        base_names = set(state.weeks.values())
        candidates = files.list_names(self.spark, self.folder)
        candidates += [
            f"{name}/{week}"
            for name in base_names
            for week in files.list_names(self.spark, f"{self.folder}/{name}")
        ]
        referenced = {
            *base_names,
            state.overlay,
            *(batch.name for batch in state.waiting),
        }
        referenced |= {f"{name}/week={week}" for week, name in state.weeks.items()}
        return [
            f"{self.folder}/{name}"
            for name in sorted(candidates)
            if name not in referenced
        ]

    def _at(self, state: TableState) -> Snapshot:
        return Snapshot(self.spark, self.folder, state)

    def _commit(self, state: TableState) -> None:
        """Commit a state derived from commit ``state.number``; fails if another writer committed first."""
        state = self._with_overlay(state)
        self._journal.add(state.number + 1, asdict(state))
        if state.name:
            register_in_catalog(self._at(state))

    def _with_overlay(self, state: TableState) -> TableState:
        if not (state.name and state.waiting):
            return replace(state, overlay=None)
        overlay_name = files.unique_name("overlay")
        merged_df = (
            self._at(state).read_versioned().filter("waiting").select(*TABLE_COLUMNS)
        )
        with_created_day(merged_df).write.parquet(f"{self.folder}/{overlay_name}")
        return replace(state, overlay=overlay_name)

    def _add_weeks(
        self,
        state: TableState,
        df: DataFrame,
        daily_stats: list[Row] | None = None,
        check_keys: bool = False,
    ) -> TableState:
        """Write complete week partitions and return the state with them added to its base.

        The written rows are read back to be counted and validated, unless ``daily_stats`` is provided.
        """
        base_name = files.unique_name("base")
        written_df = write_base(df, f"{self.folder}/{base_name}", state.buckets)
        if daily_stats is None:
            daily_stats = _validate_and_count_by_day(written_df, check_keys)
        run_ids = [
            run_id
            for run_id in (state.folded_run, *(stats.last_run for stats in daily_stats))
            if run_id is not None
        ]
        return replace(
            state,
            weeks=state.weeks
            | {week_start_date(day).isoformat(): base_name for day, *_ in daily_stats},
            days=state.days
            | {day.isoformat(): row_count for day, row_count, *_ in daily_stats},
            folded_run=max(run_ids, default=None),
        )


def _validate_and_count_by_day(df: DataFrame, check_keys: bool = False) -> list[Row]:
    """Return each day's row count (``rows``) and highest run ID (``last_run``).

    The same pass raises ``ValueError`` on a null key or day and, with ``check_keys``, on duplicate keys.
    """
    rows_per_key = (
        F.count("*").over(Window.partitionBy(KEY)) if check_keys else F.lit(1)
    )
    daily_stats = (
        df.select(KEY, DAY_COLUMN, "version.run_id")
        .withColumn("copies", rows_per_key)
        .groupBy(DAY_COLUMN)
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"count({KEY}) AS keyed_rows"),
            F.expr("max(copies) AS most_copies"),
            F.expr("max(run_id) AS last_run"),
        )
        .collect()
    )
    if any(
        stats[DAY_COLUMN] is None or stats.keyed_rows < stats.rows
        for stats in daily_stats
    ):
        raise ValueError(_MISSING_FIELDS_ERROR)
    if any(stats.most_copies > 1 for stats in daily_stats):
        raise ValueError("Some keys occur twice; the table is unchanged.")
    return daily_stats


def _checksum(snapshot: Snapshot) -> tuple:
    """Return the row count and the sum of row hashes. ``xxhash64`` skips nulls, so null flags are hashed too."""
    row_hash = F.xxhash64(*TABLE_COLUMNS, *map(F.isnull, TABLE_COLUMNS))
    return tuple(
        snapshot.read()
        .agg(F.count("*"), F.sum(row_hash.cast("decimal(20, 0)")))
        .first()
    )
