"""Read API responses saved as JSON files, one per file, using the ``api_pages`` schema.

File names must end in the pull date, followed by a page number if that date has several pages:
``requests_2024_05_15.json`` or ``2024-05-15-2.json``. Any other name fails the job instead of being skipped.
Each date is one run, with the ID of a daily run that starts at midnight (20240515000000). The page ID is the
page number followed by a 32-bit hash of the path, which distinguishes files with the same date and page number.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources.tables import stream_options

# Capture groups: year, month, day and page number.
_FILE_NAME_PATTERN = r"^.*(\d{4})[-_](\d\d)[-_](\d\d)(?:[-_](\d{1,9}))?\.json$"
_READ_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page files in a directory recursively."""
    return _to_pages(spark.read.options(**_READ_OPTIONS).text(folder, wholetext=True))


def stream_page_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the page files in a directory recursively, processing each file once."""
    reader = spark.readStream.options(
        **_READ_OPTIONS, **stream_options(files_per_batch)
    )
    return _to_pages(reader.text(folder, wholetext=True))


def _to_pages(files_df: DataFrame) -> DataFrame:
    file_name = F.col("_metadata.file_name")
    pull_date = F.when(
        file_name.rlike(_FILE_NAME_PATTERN),
        F.regexp_replace(file_name, _FILE_NAME_PATTERN, "$1-$2-$3").try_cast("date"),
    )
    missing_date_error = F.raise_error(
        F.concat(F.lit("The name of this file doesn't end in a day: "), file_name)
    )
    page_number = F.concat(
        F.lit("0"), F.regexp_extract(file_name, _FILE_NAME_PATTERN, 4)
    )
    page_id = F.shiftleft(page_number.cast("bigint"), 32) + F.crc32(
        "_metadata.file_path"
    )
    return files_df.select(
        "value",
        F.coalesce(pull_date, missing_date_error).alias("day"),
        page_id.alias("page_id"),
    ).selectExpr(
        "page_id",
        "(year(day) * 10000L + month(day) * 100 + dayofmonth(day)) * 1000000 AS run_id",
        "CAST(day AS TIMESTAMP_NTZ) AS fetched_at",
        "value AS body",
    )
