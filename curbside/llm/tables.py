"""Readers for the corpus tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from curbside.sources.tables import scan_saturates_cores, table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read_and_repartition(spark, data_dir, "documents")


def read_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return _read_and_repartition(spark, data_dir, "pages")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def _read_and_repartition(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table and repartition it if the scan would leave cores idle, since text processing is CPU-intensive."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    return (
        df
        if scan_saturates_cores(spark, data_dir, table_name)
        else df.repartition(spark.sparkContext.defaultParallelism)
    )
