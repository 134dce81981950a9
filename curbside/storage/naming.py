"""Register the stored table as a catalog view, so that any session can query it with plain SQL.

The view covers the folders of one commit: the base, and the *overlay*, which holds the merged rows of the keys
in pending batches and supersedes their base rows. The writer therefore scans the history for those keys once,
and readers never have to. Each commit atomically repoints the view at its own folders.
"""

from curbside.schema import DAY_COLUMN, KEY, TABLE_COLUMNS, TABLE_SCHEMAS
from curbside.storage import files
from curbside.storage.snapshot import Snapshot

_COLUMNS = ", ".join([*TABLE_COLUMNS, DAY_COLUMN])
_ROW_TYPE = (
    f"struct<{TABLE_SCHEMAS['service_requests']}, {DAY_COLUMN} date, created_week date>"
)


def register_in_catalog(snapshot: Snapshot) -> None:
    """Create or alter the snapshot's view, with the thirteen columns, ``created_day`` and ``created_week``.

    Filtering on the day skips row groups; filtering on the week (its Monday) also prunes partitions.
    """
    spark, state = snapshot.spark, snapshot.state
    table_path = files.qualify_path(spark, snapshot.folder).replace("`", "``")
    base_queries = [
        f"SELECT {_COLUMNS}, date(week) AS created_week FROM parquet.`{table_path}/{base_name}`"
        f" WHERE string(week) IN ({', '.join(map(repr, weeks))})"
        for base_name, weeks in state.weeks_by_folder().items()
    ]
    query = (
        " UNION ALL ".join(base_queries)
        or f"SELECT inline(CAST(array() AS array<{_ROW_TYPE}>))"
    )
    if state.overlay:
        overlay = f"parquet.`{table_path}/{state.overlay}`"
        query = f"""
            SELECT * FROM ({query}) LEFT ANTI JOIN {overlay} USING ({KEY})
            UNION ALL
            SELECT {_COLUMNS}, trunc({DAY_COLUMN}, 'week') FROM {overlay}"""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(state.name) else 'CREATE'} VIEW {state.name} AS {query}"
    )
