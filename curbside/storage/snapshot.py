"""Snapshot reads of the service request table as of a single commit.

The table consists of a *base*, with one row per key (see ``base`` for its layout), and the pending
*batches* that have been upserted but not yet compacted into it. The two are merged at read time.

Every row carries the ``version`` its fields come from and the ``first_version`` its ``loaded_at`` comes
from. The merge keeps the highest ``version`` and the lowest ``first_version``, so out-of-order and
replayed batches do not change the result.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.times import week_start_date
from curbside.operators.calendar import filter_since_day
from curbside.operators.joins import fits_broadcast
from curbside.operators.ordering import keep_latest_per_key
from curbside.schema import FIELDS, KEY, TABLE_COLUMNS, TABLE_SCHEMAS, VALUE_FIELDS
from curbside.storage.base import (
    VERSION_TYPE,
    VERSIONED_COLUMNS,
    VERSIONED_SCHEMA,
    repartition_by_bucket,
    read_bucketed,
    read_weeks,
)

_MIN_BIGINT = str(-(2**63))


def version(
    run_id: str = "run_id", page_id: str = "page_id", position: str = "position"
) -> Column:
    """Build the version struct that orders records by arrival: by run first, then page, then position."""
    return F.expr(f"CAST(struct({run_id}, {page_id}, {position}) AS {VERSION_TYPE})")


@dataclass(frozen=True)
class Batch:
    """A written folder of ``rows`` change records, one per run and key. Only the listed runs are read."""

    name: str
    runs: list[int]
    rows: int

    def only(self, run_ids: Iterable[int]) -> "Batch":
        return replace(self, runs=sorted(set(self.runs).intersection(run_ids)))


@dataclass(frozen=True)
class TableState:
    """The table metadata of one commit. Until the base is first written, it may be ``adopted`` external data."""

    number: int = 0
    adopted: str | None = None
    # Maps the Monday of each non-empty week to the name of the folder that holds its partition.
    weeks: dict[str, str] = field(default_factory=dict)
    # The base's row count for each non-empty day.
    days: dict[str, int] = field(default_factory=dict)
    buckets: int = 0
    # The highest run ID compacted into the base.
    folded_run: int | None = None
    waiting: list[Batch] = field(default_factory=list)
    # The catalog view name, and the folder from which the view reads the pending keys' rows; see ``naming``.
    name: str | None = None
    overlay: str | None = None

    @property
    def waiting_rows(self) -> int:
        return sum(batch.rows for batch in self.waiting)

    @property
    def waiting_runs(self) -> list[int]:
        return sorted({run_id for batch in self.waiting for run_id in batch.runs})

    def weeks_by_folder(self) -> dict[str, list[str]]:
        """Group the week partitions by the base folder that holds them."""
        folder_weeks: dict[str, list[str]] = {}
        for week, name in sorted(self.weeks.items()):
            folder_weeks.setdefault(name, []).append(week)
        return folder_weeks

    def weeks_only(self, weeks: Iterable[str]) -> "TableState":
        """Return a copy with the base restricted to the given weeks and the same pending runs."""
        selected_weeks = {
            week: self.weeks[week] for week in weeks if week in self.weeks
        }
        day_counts = {
            day: count
            for day, count in self.days.items()
            if week_start_date(date.fromisoformat(day)).isoformat() in selected_weeks
        }
        return replace(self, weeks=selected_weeks, days=day_counts)

    def waiting_only(self, run_ids: Iterable[int]) -> "TableState":
        """Return a copy with the pending batches restricted to the given runs and the same base."""
        selected_runs = set(run_ids)
        return replace(
            self,
            waiting=[
                batch.only(selected_runs)
                for batch in self.waiting
                if selected_runs.intersection(batch.runs)
            ],
        )


@dataclass(frozen=True)
class Snapshot:
    """The table as of one commit, isolated from later upserts and compactions.

    If the pending keys are small enough to broadcast, they are only used to filter the base. Otherwise a single
    bucketed join is used, so no join shuffles the base unless it is adopted data. A key has at most one row per
    pending run and batch, so the window partitions used for deduplication are small.
    """

    spark: SparkSession
    folder: str
    state: TableState

    def read(self) -> DataFrame:
        """Return one row per key, with the twelve fields and ``loaded_at``."""
        return self.read_versioned().select(*TABLE_COLUMNS)

    def read_versioned(self) -> DataFrame:
        """Return the table with both version columns and a ``waiting`` flag for keys in a pending batch."""
        if not self.state.waiting:
            return self._base().withColumn("waiting", F.lit(False))
        return (
            self._merge_by_filter()
            if self._keys_fit_broadcast()
            else self._merge_by_join()
        )

    def read_in_buckets(self, num_buckets: int) -> DataFrame:
        """Return versioned rows with one partition per bucket, ready to write; shuffles the base at most once."""
        if not self.state.waiting:
            return self._base_in_buckets(num_buckets)
        if self._keys_fit_broadcast():
            return repartition_by_bucket(self._merge_by_filter(), num_buckets)
        changes_df, _ = self._changes()
        return _merge_changes(
            self._base_in_buckets(num_buckets),
            repartition_by_bucket(changes_df, num_buckets),
        )

    def read_fields(self, since: date | None = None) -> DataFrame:
        """Return the twelve fields of requests created on or after ``since``, pruning the base's earlier days."""
        df = self._base(since)
        if self.state.waiting:
            changes_df, keys_df = self._changes()
            if not self._batches_are_newer():
                changes_df = changes_df.unionByName(
                    self._base().join(keys_df, KEY, "left_semi")
                )
            latest_df = filter_since_day(
                keep_latest_per_key(changes_df, [KEY], ["version"]), since
            )
            df = df.join(keys_df, KEY, "left_anti").unionByName(latest_df)
        return df.select(*FIELDS)

    def read_by_run(self, since: date | None = None) -> DataFrame:
        """Like ``read_fields``, but also return the rows superseded by pending runs.

        Each row has a validity range, as if the runs were loaded one at a time: from ``from_run`` (inclusive)
        to ``until_run`` (exclusive), which is null for current rows.

        If the base's row count for these days is at most the pending row count, its rows are shuffled along with
        the batches. That scans each side once, whereas selecting the superseded rows by key scans both twice.
        """
        unbounded_validity = {
            "from_run": F.expr(f"{_MIN_BIGINT}L"),
            "until_run": F.lit(None).cast("bigint"),
        }
        df = self._base(since).withColumns(unbounded_validity)
        if self.state.waiting:
            changes_df, keys_df = self._changes()
            if self._batches_are_newer() and self._batches_outnumber_base(since):
                df = filter_since_day(_with_until_run(df, changes_df), since)
            else:
                base_df = (
                    df
                    if self._batches_are_newer()
                    else self._base().withColumns(unbounded_validity)
                )
                versions_df = _with_until_run(
                    base_df.join(keys_df, KEY, "left_semi"), changes_df
                )
                df = df.join(keys_df, KEY, "left_anti").unionByName(
                    filter_since_day(versions_df, since)
                )
        return df.select(*FIELDS, "from_run", "until_run")

    def base_days(self) -> list[date]:
        """Return the sorted days on which the base has requests. Empty for adopted data, whose days are unknown."""
        return sorted(map(date.fromisoformat, self.state.days))

    def touched_weeks(self) -> set[str]:
        """Return the week partitions that the pending batches add rows to or remove rows from."""
        changes_df, keys_df = self._changes()
        affected_df = changes_df.unionByName(
            self._base().join(keys_df, KEY, "left_semi")
        )
        return {
            week.isoformat()
            for (week,) in affected_df.select(F.trunc("created_date", "week"))
            .distinct()
            .collect()
        }

    def _merge_by_filter(self) -> DataFrame:
        base_df, (changes_df, keys_df) = self._base(), self._changes()
        matched_df = base_df.join(keys_df, KEY, "left_semi")
        if self._batches_are_newer():
            matched_df = matched_df.drop(*VALUE_FIELDS)
        merged_df = _latest_version_per_key(
            changes_df.unionByName(matched_df, allowMissingColumns=True)
        )
        unchanged_df = base_df.join(keys_df, KEY, "left_anti")
        return unchanged_df.withColumn("waiting", F.lit(False)).unionByName(
            merged_df.withColumn("waiting", F.lit(True))
        )

    def _merge_by_join(self) -> DataFrame:
        changes_df, _ = self._changes()
        # Spark keeps the finer of two partitionings, so match the changes to the base's buckets.
        aligned_df = (
            changes_df.repartition(self.state.buckets, KEY)
            if self.state.buckets
            else changes_df
        )
        return _merge_changes(self._base(), aligned_df)

    def _batches_are_newer(self) -> bool:
        """Return whether all pending runs are newer than the base, so matching base fields need not be read."""
        return (
            self.state.folded_run is None
            or self.state.waiting_runs[0] > self.state.folded_run
        )

    def _batches_outnumber_base(self, since: date | None) -> bool:
        """Return whether the pending row count is known to be at least the base's row count from ``since`` on."""
        first_day = (since or date.min).isoformat()
        base_count = sum(
            count for day, count in self.state.days.items() if day >= first_day
        )
        return not self.state.adopted and base_count <= self.state.waiting_rows

    def _keys_fit_broadcast(self) -> bool:
        return fits_broadcast(self.spark, self.state.waiting_rows)

    def _base(self, since: date | None = None) -> DataFrame:
        first_week = week_start_date(since or date.min).isoformat()
        weeks = self.state.weeks
        week_paths = {
            week: f"{self.folder}/{name}/week={week}"
            for week, name in weeks.items()
            if week >= first_week
        }
        if self.state.adopted:
            df = _with_initial_version(self._adopted())
        elif (
            week_paths
            and self.state.waiting
            and self.state.buckets
            and not self._keys_fit_broadcast()
        ):
            df = read_bucketed(self.spark, week_paths, self.state.buckets)
        else:
            df = read_weeks(self.spark, week_paths)
        return filter_since_day(df, since).select(*VERSIONED_COLUMNS)

    def _base_in_buckets(self, num_buckets: int) -> DataFrame:
        if self.state.adopted:
            return _with_initial_version(
                repartition_by_bucket(self._adopted(), num_buckets)
            )
        # Spark uses a bucketed scan of the base only when it feeds a join.
        can_reuse_buckets = self.state.waiting and num_buckets == self.state.buckets
        return (
            self._base()
            if can_reuse_buckets
            else repartition_by_bucket(self._base(), num_buckets)
        )

    def _adopted(self) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS["service_requests"]).parquet(
            self.state.adopted
        )

    def _changes(self) -> tuple[DataFrame, DataFrame]:
        """Return the pending batches' rows and their join keys, the latter with a broadcast hint if small enough."""
        reader = self.spark.read.schema(f"{VERSIONED_SCHEMA}, run_id bigint")
        batch_dfs = [
            reader.parquet(f"{self.folder}/{batch.name}").filter(
                F.col("run_id").isin(batch.runs)
            )
            for batch in self.state.waiting
        ]
        changes_df = reduce(DataFrame.union, batch_dfs).drop("run_id")
        return changes_df, (
            F.broadcast(changes_df.select(KEY))
            if self._keys_fit_broadcast()
            else changes_df.select(KEY)
        )


def _with_initial_version(adopted_df: DataFrame) -> DataFrame:
    min_version = version(_MIN_BIGINT, _MIN_BIGINT, _MIN_BIGINT)
    return adopted_df.withColumns(
        {"version": min_version, "first_version": min_version}
    )


def _with_until_run(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return every row that was ever current, with its ``until_run``. All rows of unchanged keys are kept."""
    key_window = Window.partitionBy(KEY).orderBy(F.desc("version"))
    newer_versions = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_versions = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        changes_df.withColumns(
            {"from_run": F.col("version.run_id"), "is_change": F.lit(True)}
        )
        .unionByName(base_df, allowMissingColumns=True)
        .withColumn(
            "until_run",
            F.when(
                F.max("is_change").over(all_versions),
                F.min("from_run").over(newer_versions),
            ),
        )
        .filter("until_run IS NULL OR until_run > from_run")
        .drop("is_change")
    )


def _merge_changes(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    is_newer = "base.version IS NULL OR batch.version > base.version"
    is_earlier = "base.version IS NULL OR batch.first_version < base.first_version"
    return (
        base_df.alias("base")
        .join(_latest_version_per_key(changes_df).alias("batch"), KEY, "full")
        .selectExpr(
            KEY,
            *[
                f"IF({is_newer}, batch.{name}, base.{name}) AS {name}"
                for name in (*VALUE_FIELDS, "version")
            ],
            *[
                f"IF({is_earlier}, batch.{name}, base.{name}) AS {name}"
                for name in ("loaded_at", "first_version")
            ],
            "batch.version IS NOT NULL AS waiting",
        )
    )


def _latest_version_per_key(versions_df: DataFrame) -> DataFrame:
    key_window = Window.partitionBy(KEY).orderBy(F.desc("version"))
    all_versions = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_load = F.min(F.struct("first_version", "loaded_at")).over(all_versions)
    return (
        versions_df.withColumns(
            {"age": F.row_number().over(key_window), "first_load": first_load}
        )
        .filter("age = 1")
        .select(*FIELDS, "version", "first_load.*")
    )
