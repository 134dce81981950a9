"""Service request schemas and column groups for each stage of the pipeline."""

KEY = "unique_key"
TIME_FIELDS = ("created_date", "closed_date")
TEXT_FIELDS = (
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "status",
    "borough",
    "incident_zip",
)
NUMBER_FIELDS = ("latitude", "longitude")

VALUE_FIELDS = (*TIME_FIELDS, *TEXT_FIELDS, *NUMBER_FIELDS)
FIELDS = (KEY, *VALUE_FIELDS)
TABLE_COLUMNS = (*FIELDS, "loaded_at")

# The date part of ``created_date``, stored separately because Parquet data skipping works on dates but not timestamps.
DAY_COLUMN = "created_day"

# The response keys that may hold the list of records, in order of preference.
ENVELOPE_KEYS = ("results", "data", "rows")

# The columns that define arrival order. Deduplication keeps the latest record for each key.
ARRIVAL_COLUMNS = ("run_id", "page_id", "position")

# The only borough spellings that pass the quality check.
BOROUGHS = ("BROOKLYN", "BRONX", "MANHATTAN", "QUEENS", "STATEN ISLAND")

# Timestamps are UTC values stored as timestamp_ntz, so results don't depend on the session time zone.
FIELD_TYPES = {
    KEY: "bigint",
    **dict.fromkeys(TIME_FIELDS, "timestamp_ntz"),
    **dict.fromkeys(TEXT_FIELDS, "string"),
    **dict.fromkeys(NUMBER_FIELDS, "double"),
}

TYPED_RECORD_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in FIELD_TYPES.items()
)
TEXT_RECORD_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)

TABLE_SCHEMAS = {
    "service_requests": f"{TYPED_RECORD_SCHEMA}, loaded_at timestamp_ntz",
    "staged_requests": f"{TYPED_RECORD_SCHEMA}, run_id bigint, staged_at timestamp_ntz",
    "raw_requests": f"record_id bigint, run_id bigint, landed_at timestamp_ntz, {TEXT_RECORD_SCHEMA}",
    "api_pages": "page_id bigint, run_id bigint, fetched_at timestamp_ntz, body string",
    "load_runs": "run_id bigint, started_at timestamp_ntz, cursor_text string",
}
