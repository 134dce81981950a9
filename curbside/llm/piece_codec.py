"""SentencePiece encoding and decoding, with large texts distributed across tasks.

A large text is split into fixed-length chunks regardless of content. Each chunk yields a transfer matrix between
the pieces that may span its two boundaries (see ``max_plus``). A scan over a text's matrices, which are tiny,
resolves the boundary pieces, and each chunk then encodes its own segment, again in parallel. A text that fits
in one chunk has no boundaries to resolve and is encoded in its input partition, without a shuffle.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.max_plus import best_path, transfer_matrix
from curbside.llm.pieces import PieceModel, load_model, normalise_text
from curbside.llm.tasks import map_slices
from curbside.storage.scratch import materialize

_MATRIX_TYPE = "array<struct<entry_start: int, entry_end: int, exit_start: int, exit_end: int, score: double>>"
_CHUNK_SCHEMA = "digest binary, origin int, start int, end int, text string"
# Must match the seed of Spark's xxhash64.
_CHECKSUM_SEED = 42


def encode_documents(
    docs: DataFrame, model_path: str | None = None, chunk_chars: int = 2**15
) -> DataFrame:
    """Return each input row's ``doc_id`` and the SentencePiece ``ids`` of its full text, without special tokens.

    Null and empty texts produce no tokens. Rows with a null ``doc_id`` and duplicate rows are passed through.
    Invalid UTF-8 bytes are read as U+FFFD. The chunk size does not affect the result.
    """

    def build_output(batch: pa.RecordBatch, ids: pa.Array) -> dict:
        return {"doc_id": batch["doc_id"], "ids": ids}

    model = load_model(docs.sparkSession, model_path)
    return _encode_rows(
        docs.select("doc_id", "text"),
        model,
        chunk_chars,
        build_output,
        "doc_id bigint, ids array<int>",
    )


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each input row's ``doc_id`` and the ``text`` decoded from its ``ids``.

    The round trip is lossless, except that null becomes an empty string and U+2581 becomes a space.
    """
    model = load_model(encoded.sparkSession, model_path)

    def decode(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "text": model().decode(batch["ids"])}

    return map_slices(
        encoded.select("doc_id", "ids"), decode, "doc_id bigint, text string", by="ids"
    )


def encode_and_verify(
    docs: DataFrame,
    model_path: str | None = None,
    chunk_chars: int = 2**15,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Encode like ``encode_documents``, adding ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Row order is not guaranteed. The ``carried`` columns, such as a training position, are passed through unchanged.
    """
    model = load_model(docs.sparkSession, model_path)

    def build_output(batch: pa.RecordBatch, ids: pa.Array) -> dict:
        decoded = model().decode(ids).cast(pa.large_binary()).to_pylist()
        checksums = np.array(
            [xxhash.xxh64_intdigest(text, _CHECKSUM_SEED) for text in decoded],
            np.uint64,
        )
        round_trip = checksums.view(np.int64) == batch["checksum"].to_numpy()
        passthrough = {name: batch[name] for name in ("doc_id", *carried)}
        return passthrough | {
            "n_tokens": ids.value_lengths(),
            "ids": ids,
            "round_trip": round_trip,
        }

    df = docs.select(
        "doc_id",
        "text",
        *carried,
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("checksum"),
    )
    schema = "doc_id bigint, n_tokens bigint, ids array<int>, round_trip boolean"
    schema += "".join(
        f", {name} {dtype}" for name, dtype in docs.select(*carried).dtypes
    )
    return _encode_rows(df, model, chunk_chars, build_output, schema)


def _encode_rows(
    df: DataFrame,
    model: Callable[[], PieceModel],
    chunk_chars: int,
    build_output: Callable,
    schema: str,
) -> DataFrame:
    """Encode rows and apply ``build_output`` to each slice and its ids. Id arrays are large, so emit them per slice."""
    is_large = F.coalesce(F.octet_length("text") > chunk_chars, F.lit(False))
    small_docs = df.filter(~is_large).withColumn("text", normalise_text("text"))
    small_docs = map_slices(
        small_docs,
        lambda batch: build_output(batch, model().encode(batch["text"])),
        schema,
    )

    def encode_segments(batch: pa.RecordBatch) -> dict:
        return {
            "digest": batch["digest"],
            "start": batch["start"],
            "ids": model().encode(batch["text"]),
        }

    # Include the id in the digest so that copies of a heavily duplicated text don't skew a single task.
    digest = F.unhex(F.sha2(F.concat(F.to_json(F.struct("doc_id")), "text"), 256))
    large_docs = df.filter(is_large).withColumn("digest", digest)
    chunks = materialize(
        _build_chunks(
            large_docs.select("digest", normalise_text("text").alias("text")),
            model,
            chunk_chars,
        )
    )
    segments = chunks.join(
        _resolve_chunk_boundaries(chunks), ["digest", "start"]
    ).selectExpr(
        "digest", "start", "substring(text, first - origin + 1, last - first) AS text"
    )
    encoded = map_slices(
        segments, encode_segments, "digest binary, start int, ids array<int>"
    )
    merged = encoded.groupBy("digest").agg(
        F.expr("flatten(sort_array(collect_list(struct(start, ids))).ids) AS ids")
    )
    large_docs = large_docs.drop("text").join(merged, "digest")
    return small_docs.union(
        map_slices(
            large_docs,
            lambda batch: build_output(batch, batch["ids"]),
            schema,
            by="ids",
        )
    )


def _build_chunks(
    large_docs: DataFrame, model: Callable[[], PieceModel], chunk_chars: int
) -> DataFrame:
    """Build distinct chunks (``start``, ``end``, ``matrix``); ``text`` includes margins and begins at ``origin``."""

    def split_texts(batch: pa.RecordBatch) -> dict:
        margin, rows = int(model().widths.max()), []
        for digest, text in zip(batch["digest"].to_pylist(), batch["text"].to_pylist()):
            for start in range(0, len(text), chunk_chars):
                origin = max(start - margin, 0)
                end = min(start + chunk_chars, len(text))
                rows.append((digest, origin, start, end, text[origin : end + margin]))
        return dict(zip(["digest", "origin", "start", "end", "text"], zip(*rows)))

    def add_matrix(batch: pa.RecordBatch) -> dict:
        matrices = []
        for chunk in batch.to_pylist():
            origin = chunk["origin"]
            matrix = transfer_matrix(
                model(), chunk["text"], chunk["start"] - origin, chunk["end"] - origin
            )
            matrices.append(
                [
                    (*(origin + offset for offset in (*a, *b)), score)
                    for (a, b), score in matrix.items()
                ]
            )
        return {**dict(zip(batch.column_names, batch.columns)), "matrix": matrices}

    chunks = map_slices(large_docs, split_texts, _CHUNK_SCHEMA).distinct()
    return map_slices(chunks, add_matrix, f"{_CHUNK_SCHEMA}, matrix {_MATRIX_TYPE}")


def _resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Return the piece-aligned text range, from ``first`` to ``last``, that each chunk should encode."""

    def resolve_boundaries(batch: pa.RecordBatch) -> dict:
        rows = []
        for doc in batch.to_pylist():
            entries = [
                [tuple(entry.values()) for entry in chunk["matrix"]]
                for chunk in doc["chunks"]
            ]
            path = best_path(
                [
                    {(entry[:2], entry[2:4]): entry[4] for entry in matrix}
                    for matrix in entries
                ]
            )
            rows += [
                (doc["digest"], chunk["start"], a[0], b[0])
                for chunk, (a, b) in zip(doc["chunks"], path)
            ]
        return dict(zip(["digest", "start", "first", "last"], zip(*rows)))

    sorted_chunks = chunks.groupBy("digest").agg(
        F.expr("sort_array(collect_list(struct(start, matrix))) AS chunks")
    )
    return map_slices(
        sorted_chunks,
        resolve_boundaries,
        "digest binary, start int, first int, last int",
        by="chunks",
    )
