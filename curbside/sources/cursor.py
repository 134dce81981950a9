"""The incremental load cursor: the next run fetches records created after this high-water mark."""

import json
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.parsing import parse_time, strip
from curbside.functions.times import (
    as_utc,
    floor_time,
    format_iso_seconds,
    time_literal,
)
from curbside.operators.ordering import keep_latest_per_key
from curbside.storage import files

BYTE_ORDER_MARK = "\ufeff"


def resolve_cursors(runs: DataFrame) -> DataFrame:
    """Parse ``cursor_text`` to a whole UTC second, falling back to 24 hours before ``started_at`` if missing or invalid.

    Cursors may be edited by hand, so surrounding whitespace and byte-order marks are ignored.
    """
    return (
        runs.withColumn(
            "cursor_text", F.ltrim(strip("cursor_text"), F.lit(BYTE_ORDER_MARK))
        )
        .withColumn("saved", parse_time("cursor_text"))
        .withColumn(
            "cursor_at", floor_time("coalesce(saved, started_at - INTERVAL 24 HOURS)")
        )
        .select(
            "run_id",
            F.expr("""CASE WHEN saved IS NOT NULL THEN 'saved'
                        WHEN cursor_text != '' THEN 'unreadable'
                        ELSE 'missing' END AS origin"""),
            "cursor_at",
            format_iso_seconds("cursor_at").alias("source_text"),
        )
    )


def cursor_text(timestamp: datetime) -> str:
    """Format a cursor for storage: ISO 8601 in UTC, with second precision and an explicit offset."""
    return f"{as_utc(timestamp).isoformat(timespec='seconds')}+00:00"


class CursorStore:
    """Stores the cursor of each run. Saving the cursor marks the run as finished.

    Earlier cursors are retained, so a rerun starts from the same cursor as the original attempt.
    A run's first record is ``<run>.json``; each ``<run>.<revision>.json`` supersedes the previous one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def finished_runs(self) -> list[int]:
        """Return the sorted IDs of the runs that have saved a cursor."""
        return sorted(self._revisions())

    def last_run(self) -> int | None:
        """Return the highest run ID that has a saved cursor."""
        return max(self.finished_runs(), default=None)

    def saved(self, before_run: int | None = None) -> str | None:
        """Return the text of the latest cursor, considering only runs earlier than ``before_run`` if given."""
        run_revisions = [
            entry
            for entry in self._revisions().items()
            if before_run is None or entry[0] < before_run
        ]
        return (
            json.loads(files.read_text(self.spark, self._path(*max(run_revisions))))[
                "cursor"
            ]
            if run_revisions
            else None
        )

    def resolve(self, run_id: int, now: datetime | None = None) -> datetime | None:
        """Return the timestamp after which the given run fetches records. Without ``now`` there is no fallback."""
        run = self.spark.sql("VALUES (0)").select(
            F.lit(run_id).alias("run_id"),
            time_literal(now).alias("started_at"),
            F.lit(self.saved(before_run=run_id)).cast("string").alias("cursor_text"),
        )
        return resolve_cursors(run).first().cursor_at

    def save(self, run_id: int, cursor: str | None, **metrics: int) -> None:
        """Save a run's cursor and metrics as a new revision, superseding any previous one."""
        revision = next(
            candidate
            for candidate in count()
            if not files.exists(self.spark, self._path(run_id, candidate))
        )
        record = {"cursor": cursor, **metrics, "number": run_id, "revision": revision}
        files.create_text_atomically(
            self.spark, self._path(run_id, revision), json.dumps(record) + "\n"
        )

    def log(self, *metric_names: str) -> DataFrame:
        """Return one row per finished run, with the requested metrics and its ``saved_cursor``."""
        schema = ", ".join(
            [
                "cursor string",
                *[f"{name} bigint" for name in ("number", "revision", *metric_names)],
            ]
        )
        records = self.spark.read.schema(schema).json(
            [self.folder] if self.finished_runs() else []
        )
        latest = keep_latest_per_key(records, ["number"], ["revision"])
        return latest.select(
            F.col("number").alias("run_id"),
            *metric_names,
            parse_time("cursor").alias("saved_cursor"),
        )

    def _revisions(self) -> dict[int, int]:
        """Map each run ID to its latest revision."""
        name_parts = (
            name.removesuffix(".json").partition(".")
            for name in files.list_names(self.spark, self.folder)
        )
        return dict(
            sorted(
                (int(run_id), int(revision or 0)) for run_id, _, revision in name_parts
            )
        )

    def _path(self, run_id: int, revision: int) -> str:
        return f"{self.folder}/{run_id:012d}{f'.{revision}' if revision else ''}.json"
