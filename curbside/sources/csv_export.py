"""Export the stored table as CSV that round-trips without loss."""

from pyspark.sql import DataFrame

from curbside.functions.times import format_iso_with_offset, format_iso_seconds
from curbside.schema import FIELD_TYPES, FIELDS, TIME_FIELDS
from curbside.storage import files
from curbside.storage.outputs import VersionedOutput

# Multiline CSV files aren't splittable, so cap each file at a size that one task can read.
ROWS_PER_FILE = 1_000_000

_SCHEMA = ", ".join(
    [
        *(
            f"{name} {'string' if name in TIME_FIELDS else dtype}"
            for name, dtype in FIELD_TYPES.items()
        ),
        "loaded_at string",
    ]
)

# RFC 4180 quoting, with whitespace preserved. Null is written as an empty field and '' as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(requests: DataFrame, output: VersionedOutput) -> None:
    """Replace the export with the given requests."""
    time_cols = {name: format_iso_with_offset(name) for name in TIME_FIELDS}
    formatted = requests.withColumns(
        {**time_cols, "loaded_at": format_iso_seconds("loaded_at", " ")}
    ).select(*FIELDS, "loaded_at")
    with output.new_edition() as version:
        formatted.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
            version.path
        )


def read_export(output: VersionedOutput) -> DataFrame:
    """Read the current export, leaving timestamps as strings."""
    # The reader converts even quoted values to null if they equal nullValue, so use a sentinel that matches no value.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": files.unique_name("null"),
    }
    return (
        output.spark.read.schema(_SCHEMA).options(**options).csv(output.current().path)
    )
