"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. All but the last preserve the input columns, including any extra ones. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.curriculum import assign_schedules_round_robin, mix_documents
from curbside.llm.jaccard_join import drop_near_duplicates
from curbside.llm.piece_codec import encode_and_verify
from curbside.llm.quality_rules import drop_rejected
from curbside.llm.secret_scan import redact_secrets
from curbside.llm.tables import read_documents, read_labels
from curbside.operators.ordering import add_stored_row_number
from curbside.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Thresholds come from the labels."""
    return drop_rejected(docs, read_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, including encoded ones, and recompute ``n_chars``. Preserves all rows and null texts."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times according to the source mix, and return the rows in training order."""
    return mix_documents(docs, assign_schedules_round_robin(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip`` for every input row, including repeated rows.

    ``position`` is the 1-based row number in storage order, which is the training order.
    """
    return encode_and_verify(
        add_stored_row_number(docs.select("doc_id", "text")), carried=["position"]
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, materializing each result as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
