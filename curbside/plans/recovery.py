"""Recovery jobs that reprocess landed data: rebuild the table, and quarantine or replay bad records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.rules import is_loadable
from curbside.operators.joins import broadcast_if_small, join_lookup
from curbside.plans.warehouse import Warehouse
from curbside.quality.cleaning import (
    GLOBAL_DEDUP_KEYS,
    deduplicate_with_stats,
    filter_loadable,
    type_records,
)
from curbside.quality.mending import DEFAULT_REPAIR_RULES, RepairRules, repair_records
from curbside.quality.records import find_bad_records
from curbside.schema import ARRIVAL_COLUMNS, KEY, TEXT_RECORD_SCHEMA, TIME_FIELDS
from curbside.sources.cursor import cursor_text
from curbside.sources.landing import read_landing
from curbside.storage import files
from curbside.storage.outputs import append_by_run
from curbside.storage.scratch import materialize_with_metrics
from curbside.storage.snapshot import version

# Between a landed record's compressed and uncompressed size; the row estimate only needs to be within a factor of ten.
_BYTES_PER_RECORD = 150
_QUARANTINE_SCHEMA = f"""
    page_id bigint, position bigint, received_at timestamp_ntz, reasons array<string>, {TEXT_RECORD_SCHEMA}, run_id bigint
"""
_MAX_POSITION = str(2**63 - 1)


def rebuild_table(warehouse: Warehouse) -> None:
    """Rebuild the table as if every landed run had been loaded in order, then save the cursor.

    Use this for an initial historical load or to recover a lost table. The table rejects the new
    data if it contains a duplicate key or is missing a required field.
    """
    spark = warehouse.spark
    landing_path = warehouse.landing
    records = read_landing(spark, landing_path)
    size_bytes = (
        files.total_size(spark, landing_path)
        if files.exists(spark, landing_path)
        else 0
    )
    warehouse.table.restore(
        filter_loadable(deduplicate_with_stats(records, GLOBAL_DEDUP_KEYS)),
        size_bytes // _BYTES_PER_RECORD,
    )

    snapshot = warehouse.table.snapshot()
    if snapshot.base_days():
        max_created_date = (
            snapshot.read_fields(since=snapshot.base_days()[-1])
            .agg(F.max("created_date"))
            .first()[0]
        )
        latest_run_id = max(
            [snapshot.state.folded_run, *warehouse.cursor.finished_runs()]
        )
        warehouse.cursor.save(latest_run_id, cursor_text(max_created_date))


def quarantine(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Append the bad records to the quarantine directory and return its contents."""
    return append_by_run(
        find_bad_records(records), warehouse.quarantine, ["page_id", "position"]
    )


def quarantine_landed(
    warehouse: Warehouse, run_ids: Sequence[int] | None = None
) -> DataFrame:
    """Quarantine the bad records from the given landed runs, or from all runs by default."""
    return quarantine(
        warehouse, read_landing(warehouse.spark, warehouse.landing, run_ids)
    )


def replay_quarantine(
    warehouse: Warehouse, rules: RepairRules = DEFAULT_REPAIR_RULES
) -> DataFrame:
    """Repair and reprocess records quarantined for a missing or invalid key or creation time.

    Records that now parse are upserted with their original arrival order, so they never overwrite a newer
    version and the replay is idempotent. Load times, the quarantine and the cursor are left unchanged.
    Returns each parsed record with its ``outcome`` and the ``table_status`` of its key after the replay.
    """
    spark, table = warehouse.spark, warehouse.table
    paths = [warehouse.quarantine] if files.exists(spark, warehouse.quarantine) else []
    was_dropped = F.arrays_overlap("reasons", F.lit(["bad_key", "bad_created_date"]))
    repaired = repair_records(
        spark.read.schema(_QUARANTINE_SCHEMA).parquet(*paths).filter(was_dropped), rules
    )

    snapshot_before = table.snapshot()
    # For first_version, order the replay after all runs loaded so far and before any future run.
    loaded_runs = [
        run
        for run in (
            snapshot_before.state.folded_run,
            *snapshot_before.state.waiting_runs,
        )
        if run is not None
    ]
    replay_version = version(
        f"greatest(run_id, {max(loaded_runs, default='NULL')})", _MAX_POSITION, "run_id"
    )
    table.commit(
        table.write(
            filter_loadable(deduplicate_with_stats(repaired)).withColumn(
                "first_version", replay_version
            )
        )
    )

    parsed = type_records(
        repaired.select(*ARRIVAL_COLUMNS, KEY, *TIME_FIELDS), [KEY, *TIME_FIELDS]
    )
    parsed, metrics = materialize_with_metrics(parsed)
    keys = broadcast_if_small(
        parsed.filter(is_loadable()).select(KEY).distinct(), metrics["rows"]
    )
    existing_keys = (
        snapshot_before.read_fields()
        .join(keys, KEY, "left_semi")
        .selectExpr(KEY, "true AS was_stored")
    )
    stored = (
        table.snapshot()
        .read_versioned()
        .join(keys, KEY, "left_semi")
        .select(KEY, "status", "version")
    )
    outcome = (
        F.when(~is_loadable(), "unreadable")
        .when(F.col("version") > version(), "superseded")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return join_lookup(
        parsed,
        stored.join(existing_keys, KEY, "left"),
        [KEY],
        "struct(page_id, position)",
        "left",
    ).select(
        *parsed.columns,
        outcome.alias("outcome"),
        F.when(is_loadable(), F.col("status")).alias("table_status"),
    )
