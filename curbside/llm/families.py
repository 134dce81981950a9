"""Partition documents into families of similar documents by prefix filtering on their shingle sets.

Tokens are ordered globally, rare before frequent. A set's *prefix* is roughly its first fifth: long enough that
two sets meeting the similarity threshold share several prefix tokens.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.frequencies import with_frequencies
from curbside.llm.tasks import map_slices
from curbside.llm.token_groups import Similarity, TokenGroup
from curbside.llm.words import list_array, lengths_to_offsets
from curbside.operators.joins import broadcast_if_small, join_lookup
from curbside.operators.screening import bloom_filter_join
from curbside.storage.scratch import materialize, materialize_with_metrics

# Rare tokens have a priority below this value; frequent tokens have a priority of up to twice this value.
_PRIORITY_LEVELS = 1024


def profile_token_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's set ``size``, ``rare`` token count, ``prefix``, prefix overlap required to match (``needs``)
    and ``representative`` (the smallest id with an identical set).
    """
    docs, lookup_frequencies = with_frequencies(
        docs.select("doc_id", "text"), similarity.shingle_sets
    )

    def profile_batch(batch: pa.RecordBatch) -> dict:
        token_sets = similarity.shingle_sets(batch["text"])
        sizes = np.array([len(tokens) for tokens in token_sets])
        frequencies = np.split(
            lookup_frequencies(batch, np.concatenate(token_sets)),
            lengths_to_offsets(sizes)[1:-1],
        )
        prefix_lengths = (
            sizes
            - _min_overlap(sizes, similarity)
            + _required_prefix_hits(sizes, similarity)
        )
        return {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "digest": [xxhash.xxh3_128_digest(tokens) for tokens in token_sets],
            "rare": sizes - [np.count_nonzero(freqs) for freqs in frequencies],
            "prefix": list_array(
                [
                    tokens[freqs.argsort(kind="stable")[:n]]
                    for tokens, freqs, n in zip(token_sets, frequencies, prefix_lengths)
                ]
            ),
            "needs": _required_prefix_hits(_min_overlap(sizes, similarity), similarity),
        }

    schema = "doc_id bigint, size bigint, digest binary, rare int, prefix array<bigint>, needs int"
    profiles = materialize(map_slices(docs, profile_batch, schema))
    digest_groups = (
        profiles.filter("size > 0")
        .groupBy("digest")
        .agg(F.expr("min(doc_id) AS first"), F.expr("count(*) AS n"))
    )
    profiles = join_lookup(
        profiles, digest_groups.filter("n > 1").drop("n"), ["digest"], "doc_id", "left"
    )
    return profiles.withColumn(
        "representative", F.expr("IF(first < doc_id, first, doc_id)")
    ).drop("digest", "first")


def assign_families(
    docs: DataFrame, profiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return shared prefix token postings and the representatives with enough of them to match, with ``family`` and text.

    Each document is assigned to the family of its highest-priority token (``pull``). A rare token's priority is
    the number of prefixes containing it. A frequent token ranks higher, taking the ``standing`` of its most central
    document, the one with the lowest fraction of rare tokens. All near-duplicates of a common text thus share a family.
    """
    doc_priority = _priority_key(
        f"{_PRIORITY_LEVELS} + {_PRIORITY_LEVELS - 1} * (size - rare) DIV size",
        "doc_id",
    )
    distinct_sets = profiles.filter("doc_id = representative AND size > 0").withColumn(
        "standing", doc_priority
    )
    # These tokens are rare, so the window partitions stay small.
    rare_postings = (
        distinct_sets.selectExpr("doc_id", "explode(slice(prefix, 1, rare)) AS token")
        .withColumn("holders", F.count("*").over(Window.partitionBy("token")))
        .filter("holders > 1")
        .select(
            "token",
            "doc_id",
            _priority_key(f"least(holders, {_PRIORITY_LEVELS - 1})", "token").alias(
                "pull"
            ),
        )
    )
    frequent_postings = materialize(
        distinct_sets.selectExpr(
            "doc_id",
            "standing",
            "explode(slice(prefix, rare + 1, size(prefix))) AS token",
        )
    )
    token_priorities = frequent_postings.groupBy("token").agg(
        F.max("standing").alias("pull")
    )
    frequent_postings = join_lookup(
        frequent_postings.drop("standing"), token_priorities, ["token"], "doc_id"
    ).withColumn("frequent", F.lit(True))
    postings = materialize(
        rare_postings.withColumn("frequent", F.lit(False)).unionByName(
            frequent_postings
        )
    )

    assignments = postings.groupBy("doc_id").agg(
        F.count("*").alias("shared"), F.max("pull").alias("family")
    )
    members = distinct_sets.select("doc_id", "size", "rare", "needs", "standing").join(
        assignments, "doc_id"
    )
    members, metrics = materialize_with_metrics(
        members.filter("shared >= needs").drop("shared").distinct()
    )
    texts = docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").filter(
        F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return postings.drop("pull"), materialize(
        bloom_filter_join(texts, members, metrics["rows"], "doc_id")
    )


def mark_core_members(
    members: DataFrame, similarity: Similarity, is_large: Column
) -> tuple[DataFrame, DataFrame]:
    """Flag large-family members that match their leader as ``core``; return the members without text and those edges.

    Core members are already connected through the leader, so they need no pairwise comparison. This keeps the work
    linear when a text has millions of near-duplicates. ``is_large`` is an aggregate over a family's members.
    """
    families = members.groupBy("family").agg(
        is_large.alias("large"), F.max_by("doc_id", "standing").alias("doc_id")
    )
    large_families, metrics = materialize_with_metrics(
        families.filter("large").drop("large")
    )
    if not metrics["rows"]:
        return members.drop("text").withColumn(
            "core", F.lit(False)
        ), large_families.selectExpr("doc_id AS a", "doc_id AS b")

    def match_to_leaders(batch: pa.RecordBatch) -> dict:
        leader_texts = batch["leader_text"].dictionary_encode()
        token_sets = similarity.shingle_sets(batch["text"])
        matched_rows = []
        for leader_index, leader_tokens in enumerate(
            similarity.shingle_sets(leader_texts.dictionary)
        ):
            rows = np.flatnonzero(leader_texts.indices.to_numpy() == leader_index)
            group = TokenGroup.of(rows, [token_sets[row] for row in rows])
            matched_rows.append(
                TokenGroup.of(rows[:1], [leader_tokens]).links_to(group, similarity)[1]
            )
        return dict(
            zip(
                "ab",
                batch.select(["doc_id", "leader"])
                .take(np.concatenate(matched_rows))
                .columns,
            )
        )

    leaders = members.join(
        broadcast_if_small(large_families, metrics["rows"]), ["family", "doc_id"]
    ).selectExpr(
        "family", "doc_id AS leader", "size AS leader_size", "text AS leader_text"
    )
    members_with_leader = join_lookup(members, leaders.distinct(), ["family"], "doc_id")
    candidates = members_with_leader.filter(
        similarity.links(
            F.least("size", "leader_size"), F.col("size"), F.col("leader_size")
        )
    )
    edges = materialize(map_slices(candidates, match_to_leaders, "a bigint, b bigint"))
    core_members = edges.selectExpr("a AS doc_id", "true AS core").distinct()
    return (
        join_lookup(
            members.drop("text"), core_members, ["doc_id"], "size", "left"
        ).fillna({"core": False}),
        edges,
    )


def _min_overlap(size: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Return the minimum token overlap for a match, which is also the minimum size of a matching set."""
    return -(-size * similarity.percent // 100)


def _required_prefix_hits(size: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Return how many shared tokens a prefix is sized to contain. Requiring several filters out chance overlaps."""
    return np.minimum(2 + size // 50, _min_overlap(size, similarity))


def _priority_key(priority_expr: str, id_col: str) -> Column:
    """Build a key below 2^61 that sorts by priority and is unique per ``id_col``, barring harmless hash collisions."""
    return F.expr(
        f"shiftleft({priority_expr}, 50) + shiftrightunsigned(xxhash64({id_col}), 14)"
    )
