"""Exact self-join of documents on the Jaccard similarity of their word shingles, using a token-group matrix.

1. Deduplicate documents with identical shingle (token) sets, keeping the smallest id as the representative.
2. Prune documents whose prefix (see ``families``) shares too few tokens with the corpus to match anything.
3. Partition the rest into families by their most frequent prefix token, which co-locates similar documents,
   and split each family into bounded-size groups that store the union of their tokens.
4. Build the matrix, an inverted index from prefix token to groups and their set sizes. Summing a query's hits
   bounds its overlap with each group. Candidate groups must then pass a tighter bound from the token union
   before exact verification, so pages that share a template but have enough unique text probe no other group.

Tokens are compared by 64-bit fingerprints. Nothing is sampled or capped in a way that could miss a match.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.families import assign_families, profile_token_sets, mark_core_members
from curbside.llm.tasks import map_batches, iter_slices, spread
from curbside.llm.token_groups import Similarity, TokenGroup
from curbside.operators.components import connected_components, find_local_roots
from curbside.operators.joins import join_lookup, salted_join
from curbside.operators.screening import bloom_filter_join
from curbside.storage.scratch import materialize, materialize_with_metrics

# Approximate maximum number of documents and tokens per group.
GROUP_DOCUMENTS, GROUP_TOKENS = 256, 250_000

# A document's role in a group. Members must sort before visitors, the documents that probe the group.
_CORE_MEMBER, _MEMBER, _VISITOR = range(3)


class _GroupedDocument(NamedTuple):
    block: tuple[int, int, int]
    doc_id: int
    tokens: np.ndarray


def similarity_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The similarity threshold is inclusive. Null texts and texts without words match nothing. Each id is assumed
    to identify one text, and duplicate rows produce duplicate results. Rows with a null id are excluded from
    matching and get a null component.
    """
    profiles = profile_token_sets(docs, similarity)
    postings, members = assign_families(docs, profiles)
    with_cores, leader_edges = mark_core_members(
        members, similarity, _groups_needed() > 1
    )
    assignments = _assign_groups(postings, with_cores, similarity)
    edges = _open_groups(
        members, assignments, similarity, _spanning_forest
    ).unionByName(leader_edges)
    labels = materialize(connected_components(edges))
    min_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    labels = join_lookup(labels, min_ids, ["component"], "node").selectExpr(
        "node AS representative", "smallest"
    )
    labelled = join_lookup(
        profiles.drop("prefix"), labels, ["representative"], "doc_id", "left"
    )
    return labelled.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(smallest, representative) AS component_id",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar representative pairs ``(a, b)`` with a < b, and each ``doc_id``'s ``representative``.

    The pair count is quadratic in the number of near-duplicates of a text; ``similarity_components`` avoids that.
    """
    profiles = profile_token_sets(docs, similarity)
    postings, members = assign_families(docs, profiles)
    assignments = _assign_groups(
        postings, members.withColumn("core", F.lit(False)), similarity
    )
    edges = _open_groups(members, assignments, similarity, lambda a, b: (a, b))
    pairs = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    return pairs, profiles.select("doc_id", "representative")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Rows with a null id are kept.

    Rows that share an id count as one document: the longest text is chosen, with ties going to the last in sort order.
    """
    components = similarity_components(docs, similarity).filter("doc_id IS NOT NULL")
    id_stats = components.groupBy("doc_id").agg(
        F.expr("min(component_id) = doc_id AS stays"), F.expr("count(*) AS n")
    )
    dropped_or_repeated = id_stats.filter("NOT stays OR n > 1")
    duplicates, metrics = materialize_with_metrics(
        dropped_or_repeated, F.expr("count_if(stays) AS repeated")
    )
    columns = [f"`{name.replace('`', '``')}`" for name in docs.columns]
    deduped = bloom_filter_join(
        docs, duplicates.select("doc_id"), metrics["rows"], "doc_id", "left_anti"
    ).select(*columns)
    if metrics["repeated"]:
        repeated = bloom_filter_join(
            docs, duplicates.filter("stays"), metrics["repeated"], "doc_id", "left_semi"
        )
        longest = F.max_by(
            F.struct(*columns), F.struct(F.length("text"), "text")
        ).alias("row")
        deduped = deduped.union(repeated.groupBy("doc_id").agg(longest).select("row.*"))
    return deduped


def _groups_needed() -> Column:
    """Return an aggregate for the number of groups needed to hold a family's members."""
    return F.expr(
        f"ceil(greatest(count(*) / {GROUP_DOCUMENTS}, least(sum(size) / {GROUP_TOKENS}, count(*))))"
    )


def _assign_groups(
    postings: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Assign each ``doc_id`` a ``role`` per ``group``: member of its own group and visitor of its candidate groups.

    A group is one ``part`` of a family. A core is treated as a separate family.
    """
    members = members.withColumn("family", F.expr("2 * family + int(core)"))
    families = members.groupBy("family").agg(
        F.count("*").alias("members"), _groups_needed().alias("parts")
    )
    members = join_lookup(members, families, ["family"], "doc_id")
    members = members.withColumn("own_part", F.expr("pmod(xxhash64(doc_id), parts)"))
    role = f"IF(core, {_CORE_MEMBER}, {_MEMBER}) AS role"
    memberships = members.selectExpr(
        "xxhash64(family, own_part) AS group", role, "doc_id"
    )
    candidates = _find_candidate_groups(postings, members, similarity)
    return memberships.union(
        candidates.selectExpr(
            "xxhash64(other, part) AS group", f"{_VISITOR} AS role", "doc_id"
        )
    )


def _open_groups(
    members: DataFrame, places: DataFrame, similarity: Similarity, reduce: Callable
) -> DataFrame:
    """Find similarity edges ``(a, b)`` within each group and with its visitors, and apply ``reduce`` to them.

    Each group is built once, and its visitors are streamed against it.
    """
    assigned = join_lookup(members.select("doc_id", "text"), places, ["doc_id"], "text")
    assigned = spread(assigned, "group").sortWithinPartitions("group", "role")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        edges = (
            queries.links_to(group, similarity)
            for queries, group in _iter_group_pairs(batches, similarity)
        )
        for edge_batch in batched(
            (reduce(a[a != b], b[a != b]) for a, b in edges), GROUP_DOCUMENTS
        ):
            yield dict(zip("ab", map(np.concatenate, zip(*edge_batch))))

    return map_batches(assigned, find_edges, "a bigint, b bigint")


def _find_candidate_groups(
    postings: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the groups (``other`` family and ``part``) that pass the size and prefix filters for each ``doc_id``.

    If two prefixes share a frequent token, both contain all their sets' rare tokens, so any rare token without
    an index hit lowers the overlap bound. Similarity is symmetric, so only the smaller of two families probes
    the other, and within a family only the earlier group probes the later one.
    """
    postings = join_lookup(postings, members.drop("standing"), ["doc_id"], "token")
    should_probe = """IF(family = other, NOT core AND own_part < coalesce(other_part, other_parts - 1),
        members < other_members OR members = other_members AND family < other)"""
    unshared_rare = F.expr("greatest(rare - hits, 0)"), F.expr(
        "greatest(fewest_rare - hits, 0)"
    )
    return (
        salted_join(
            postings, _build_inverted_index(postings), ["token"], "doc_id", "inner"
        )
        .filter(should_probe)
        # Frequent tokens only need to find sets that share no rare token with the query; rare tokens find the rest.
        .filter(
            _may_link(
                F.expr("IF(frequent, rare, 0)"),
                F.expr("IF(frequent, fewest_rare, 0)"),
                similarity,
            )
        )
        .withColumn(
            "first_part",
            F.expr("coalesce(other_part, IF(family = other, own_part + 1, 0))"),
        )
        .withColumn("last_part", F.expr("coalesce(other_part, other_parts - 1)"))
        .groupBy(
            "doc_id",
            "size",
            "rare",
            "needs",
            "frequent",
            "other",
            "first_part",
            "last_part",
        )
        .agg(
            F.count("*").alias("hits"),
            *_size_bound_aggregates("smallest", "largest", "fewest_rare"),
        )
        .filter(
            F.expr("hits >= needs")
            | (~F.col("frequent") & _may_link(*unshared_rare, similarity))
        )
        .selectExpr(
            "doc_id", "other", "explode(sequence(first_part, last_part)) AS part"
        )
        .distinct()
    )


def _build_inverted_index(postings: DataFrame) -> DataFrame:
    """Build one entry per ``token`` and group containing it, omitting entries that no other group would probe.

    A frequent token gets one entry per family, with a null ``other_part``, to keep its posting list short.
    """
    entries = postings.groupBy(
        "token",
        *map(
            F.expr,
            [
                "family AS other",
                "members AS other_members",
                "parts AS other_parts",
                "core AS other_core",
            ],
        ),
        F.expr("IF(frequent, NULL, own_part) AS other_part"),
    ).agg(*_size_bound_aggregates("size", "size", "rare"))
    window = Window.partitionBy("token").orderBy(
        "other_members", "other", F.expr("IF(other_core, NULL, other_part)")
    )
    probed_within_family = "other_part IS NULL AND other_parts > 1 AND NOT other_core"
    return entries.withColumn("turn", F.rank().over(window)).filter(
        f"turn > 1 OR {probed_within_family}"
    )


def _size_bound_aggregates(min_col: str, max_col: str, rare: str) -> list[Column]:
    """Return aggregates for the set size range and minimum rare-token count, as used by ``_may_link``."""
    return [
        F.min(min_col).alias("smallest"),
        F.max(max_col).alias("largest"),
        F.min(rare).alias("fewest_rare"),
    ]


def _may_link(
    unshared: Column, other_unshared: Column, similarity: Similarity
) -> Column:
    """Check if a set of ``size`` can match one sized ``smallest`` to ``largest``, given their unshared token counts."""
    max_overlap = F.col("size") - unshared
    best_size = F.least(F.greatest(max_overlap + other_unshared, "smallest"), "largest")
    return similarity.links(
        F.least(max_overlap, best_size - other_unshared), F.col("size"), best_size
    )


def _iter_group_pairs(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[tuple[TokenGroup, TokenGroup]]:
    """Yield each bounded block of queries with the group it probes. Rows must be sorted by group and role."""

    def iter_documents() -> Iterator[_GroupedDocument]:
        # Give each visitor a minimum weight so that blocks are bounded in both document count and token count.
        weight = 0
        for batch_slice in (
            batch[row_range]
            for batch in batches
            for row_range in iter_slices(batch["text"])
        ):
            keys = (
                batch_slice[name].to_pylist() for name in ("group", "role", "doc_id")
            )
            for group, role, doc_id, tokens in zip(
                *keys, similarity.shingle_sets(batch_slice["text"])
            ):
                weight += max(len(tokens), GROUP_TOKENS // GROUP_DOCUMENTS) * (
                    role == _VISITOR
                )
                yield _GroupedDocument(
                    (group, role, weight // GROUP_TOKENS), doc_id, tokens
                )

    member_group_id, member_group = None, None
    for (group, role, _), block in groupby(iter_documents(), key=attrgetter("block")):
        _, ids, token_sets = zip(*block)
        token_group = TokenGroup.of(np.array(ids), token_sets)
        if role != _VISITOR:
            member_group_id, member_group = group, token_group
        if group == member_group_id and (
            role == _VISITOR or (role == _MEMBER and len(ids) > 1)
        ):
            yield token_group, member_group


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one per document while preserving connectivity."""
    if len(a) <= 2:
        return a, b
    roots = find_local_roots(pa.table({"a": a, "b": b}))
    return roots["node"].to_numpy(), roots["root"].to_numpy()
