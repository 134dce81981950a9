"""A commit log stored as sequentially numbered JSON files."""

import json

from pyspark.sql import SparkSession

from curbside.storage import files


class CommitLog:
    """Consecutively numbered, single-line JSON records, each holding the full committed state.

    Readers only need the latest record. Writers use optimistic concurrency: each claims the number after the
    one it read, so when two race, the second fails instead of overwriting the first.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._next = 0

    def add(self, number: int, record: dict) -> None:
        """Write a commit record atomically, or raise ``FileExistsError`` if its number is taken."""
        files.create_text_atomically(
            self.spark,
            self._path(number),
            json.dumps({**record, "number": number}) + "\n",
        )

    def next_number(self) -> int:
        """Return the next unused commit number. Once a record has been seen, only later numbers are checked."""
        if not self._next:
            file_names = files.list_names(self.spark, self.folder)
            self._next = max(
                (int(name.removesuffix(".json")) + 1 for name in file_names), default=0
            )
        while files.exists(self.spark, self._path(self._next)):
            self._next += 1
        return self._next

    def is_empty(self) -> bool:
        return self.next_number() == 0

    def latest(self) -> dict | None:
        """Return the latest record, including its ``number``, or ``None`` if the log is empty."""
        next_number = self.next_number()
        return (
            json.loads(files.read_text(self.spark, self._path(next_number - 1)))
            if next_number
            else None
        )

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:012d}.json"
