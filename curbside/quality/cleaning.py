"""Parse and deduplicate landed records into typed batches with one row per request.

*Records* are rows with the twelve fields as strings, the ``ARRIVAL_COLUMNS`` and ``received_at``, as
read from the landing directory or extracted from response pages.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.parsing import parse_key, parse_number, parse_time, strip
from curbside.functions.rules import has_bad_borough, is_loadable
from curbside.operators.filters import filter_without_pushdown
from curbside.operators.ordering import keep_latest_per_key
from curbside.schema import (
    ARRIVAL_COLUMNS,
    FIELDS,
    KEY,
    NUMBER_FIELDS,
    TIME_FIELDS,
    VALUE_FIELDS,
)
from curbside.storage.snapshot import version

PARSERS = {
    KEY: parse_key,
    **dict.fromkeys(TIME_FIELDS, parse_time),
    **dict.fromkeys(NUMBER_FIELDS, parse_number),
}

# Fields needed for deduplication and quality checks. Only these are parsed before the shuffle;
# the rest are parsed afterwards, once duplicate and invalid records have been dropped.
CHECKED_FIELDS = (KEY, "created_date", "borough")
_OTHER_FIELDS = tuple(name for name in FIELDS if name not in CHECKED_FIELDS)

PER_RUN_DEDUP_KEYS = (KEY, "run_id")
GLOBAL_DEDUP_KEYS = (KEY,)


def type_records(records: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """Trim the given string fields and parse keys, timestamps and numbers. Unparseable values become null."""
    return records.withColumns(
        {name: PARSERS.get(name, strip)(name) for name in fields}
    )


def parse_loadable_records(records: DataFrame) -> DataFrame:
    """Parse the records that have a valid key and creation time, without deduplicating."""
    return type_records(_filter_required_fields(records), _OTHER_FIELDS)


def get_latest_records(
    records: DataFrame, keys: Sequence[str] = PER_RUN_DEDUP_KEYS
) -> DataFrame:
    """Return the latest loadable record per key, parsed. An invalid record never supersedes a valid one."""
    return type_records(
        keep_latest_per_key(_filter_required_fields(records), keys, ARRIVAL_COLUMNS),
        _OTHER_FIELDS,
    )


def clean_batches(records: DataFrame) -> DataFrame:
    """Return each run's cleaned batch: the latest parsed record per key that has a valid key and creation time."""
    return get_latest_records(records).select("run_id", *FIELDS)


def deduplicate_with_stats(
    records: DataFrame, keys: Sequence[str] = PER_RUN_DEDUP_KEYS
) -> DataFrame:
    """Deduplicate records to one typed row per key for both the upsert and the quality checks, in one shuffle.

    Each row has the fields, ``version`` and ``received_at`` of the key's latest loadable record, and the
    ``first_version`` and ``loaded_at`` of its earliest; all of these are null if no record is loadable.
    It also has the key's ``records``, ``null_created`` and ``bad_boroughs`` counts. Duplicates are
    partially aggregated before the shuffle, so a heavily repeated placeholder key does not cause skew.

    Fields other than the ``CHECKED_FIELDS`` are optional in the input.
    """
    fields = [name for name in VALUE_FIELDS if name in records.columns]
    deduplicated = (
        type_records(records, CHECKED_FIELDS)
        .withColumn("version", F.when(is_loadable(), version()))
        .groupBy(*keys)
        .agg(
            F.expr(
                f"max_by(struct({', '.join(fields)}, version, received_at), version) AS last"
            ),
            F.expr(
                "min_by(struct(version AS first_version, received_at AS loaded_at), version) AS first"
            ),
            F.expr("count(*) AS records"),
            F.expr("count_if(created_date IS NULL) AS null_created"),
            F.count_if(has_bad_borough()).alias("bad_boroughs"),
        )
        .select(*keys, "last.*", "first.*", "records", "null_created", "bad_boroughs")
    )
    return type_records(
        deduplicated, [name for name in _OTHER_FIELDS if name in fields]
    )


def filter_loadable(deduplicated: DataFrame) -> DataFrame:
    """Return the deduplicated rows that can be loaded into the table."""
    return deduplicated.filter("version IS NOT NULL")


def _filter_required_fields(records: DataFrame) -> DataFrame:
    return filter_without_pushdown(type_records(records, CHECKED_FIELDS), is_loadable())
