"""Queries that run the corpus operators on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.curriculum import assign_schedules_round_robin, plan_mix
from curbside.llm.html_extraction import extract_main_text
from curbside.llm.jaccard_join import similarity_components
from curbside.llm.neighbours import find_nearest_neighbours
from curbside.llm.piece_codec import encode_and_verify
from curbside.llm.quality_classifier import train_quality_classifier
from curbside.llm.quality_rules import evaluate_documents
from curbside.llm.secret_scan import PATTERNS, scan_secrets
from curbside.llm.substring_dedup import remove_repeated_passages
from curbside.llm.tables import (
    read_documents,
    read_embeddings,
    read_labels,
    read_web_pages,
)
from curbside.llm.token_counts import count_tokens

CONTEXT_TOKENS = 4096


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_embeddings(spark, data_dir)
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and keep flag from a weakly supervised classifier trained on heuristic votes."""
    docs = read_documents(spark, data_dir)
    return train_quality_classifier(docs).score(docs)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    return count_tokens(read_documents(spark, data_dir)).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_web_pages(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and rule results, using cutoffs that bound false rejection per language."""
    results = evaluate_documents(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select(
        "doc_id",
        *signals,
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages; return each document's word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a hash of the plaintext findings."""

    def format_spans(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    findings = scan_secrets(read_documents(spark, data_dir))
    return findings.withColumn(
        "plain", F.expr("filter(secrets, s -> size(s.layers) = 0)")
    ).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ],
        f"sha2({format_spans('plain')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        "bigint(size(secrets) - size(plain)) AS n_encoded",
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_and_verify(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.8 on 5-word shingles."""
    return similarity_components(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled amount and first position in a curriculum with round-robin mean weights 1-3."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, assign_schedules_round_robin(docs))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "get(positions, 0) AS first_position",
    )
