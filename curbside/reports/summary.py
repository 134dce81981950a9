"""Run summaries, published as small files at fixed paths: the run date, quality status and a week of metrics.

``runs/<run_id>.json`` holds a run's summary and ``latest.json`` holds the summary with the highest run ID.
Both are JSON Lines files with one line per day of metrics, newest first.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from curbside.storage import files

SUMMARY_SCHEMA = """
    run_id bigint, run_date date, quality_status string, failed_checks array<string>,
    request_date date, total_requests bigint, closed_requests bigint, open_requests bigint
"""

_EMPTY_METRICS = Row(
    request_date=None, total_requests=0, closed_requests=0, open_requests=0
)


@dataclass(frozen=True)
class Verdict:
    """The result of the quality checks on a run's cleaned batch."""

    run_id: int
    run_date: date | None
    failed_checks: tuple[str, ...]

    @classmethod
    def of(
        cls,
        run_id: int,
        run_date: date | None,
        row_count: int,
        bad_borough_count: int,
        truncated: bool = False,
    ) -> "Verdict":
        failed = {
            "borough_valid": bad_borough_count > 0,
            "not_empty": row_count == 0,
            "pull_complete": truncated,
        }
        return cls(
            run_id,
            run_date,
            tuple(name for name, has_failed in failed.items() if has_failed),
        )


class SummaryStore:
    """Reads and writes the run summaries in a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.latest_path = f"{folder}/latest.json"
        self._runs = f"{folder}/runs"

    def exists(self) -> bool:
        return files.exists(self.spark, self.latest_path)

    def publish(self, verdict: Verdict, metrics: Sequence[Row]) -> None:
        """Write a run's summary, overwriting any previous one. An empty table produces one line with a null date."""
        run_fields = {
            "run_id": verdict.run_id,
            "run_date": verdict.run_date,
            "quality_status": "FAIL" if verdict.failed_checks else "PASS",
            "failed_checks": verdict.failed_checks,
        }
        lines = "".join(
            json.dumps(run_fields | row.asDict(), default=str) + "\n"
            for row in metrics or [_EMPTY_METRICS]
        )
        files.write_text(self.spark, self._path(verdict.run_id), lines)
        if (
            self._first_line(self.latest_path).get("run_id", verdict.run_id)
            <= verdict.run_id
        ):
            files.write_text(self.spark, self.latest_path, lines)

    def with_earlier_parts(self, verdict: Verdict) -> Verdict:
        """Merge one micro-batch's check results with those already published for the same run."""
        previous = self._first_line(self._path(verdict.run_id))
        if not previous:
            return verdict
        current_failures = set(verdict.failed_checks)
        previous_failures = set(previous["failed_checks"])
        failed = (current_failures | previous_failures) - {"not_empty"} | (
            current_failures & previous_failures
        )
        dates = filter(
            None,
            [
                verdict.run_date,
                previous["run_date"] and date.fromisoformat(previous["run_date"]),
            ],
        )
        return replace(
            verdict,
            run_date=min(dates, default=None),
            failed_checks=tuple(sorted(failed)),
        )

    def read(self) -> DataFrame:
        """Read the summaries of all runs."""
        return self.spark.read.schema(SUMMARY_SCHEMA).json(
            [self._runs] if self.exists() else []
        )

    def latest(self) -> DataFrame:
        """Read the summary with the highest run ID."""
        return self.spark.read.schema(SUMMARY_SCHEMA).json(
            [self.latest_path] if self.exists() else []
        )

    def _path(self, run_id: int) -> str:
        return f"{self._runs}/{run_id}.json"

    def _first_line(self, path: str) -> dict:
        text = (
            files.read_text(self.spark, path) if files.exists(self.spark, path) else ""
        )
        return json.loads(text.partition("\n")[0] or "{}")
