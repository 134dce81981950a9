"""Map-side token counting that never shuffles pre-tokens.

A text's token count is the sum of its pre-tokens' token counts. Frequent pre-tokens are looked up in a compact
broadcast table. The rest go through a per-worker cache, and only cache misses are encoded.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.fingerprint_table import FingerprintTable
from curbside.llm.pieces import PieceModel, PreTokens, load_model, normalise_text
from curbside.llm.tasks import map_batches, make_sliced_udf, sample_rows, iter_slices
from curbside.llm.words import lengths_to_offsets

# The driver collects at most ``table_size`` entries from each of these tasks.
_COUNT_TASKS = 8


def count_tokens(
    docs: DataFrame,
    model_path: str | None = None,
    table_size: int = 2**18,
    sample_size: int = 10_000,
) -> DataFrame:
    """Return ``doc_id``, the UTF-8 size ``n_bytes`` and the SentencePiece count ``n_tokens`` for each input row.

    BOS and EOS tokens are not counted; null and empty texts have no tokens. Null ids and duplicate rows are
    passed through. The lookup table (9 MB by default) holds the ``table_size`` most frequent pre-tokens from
    about ``sample_size`` texts; both parameters affect performance only.
    """
    get_model = load_model(docs.sparkSession, model_path)
    sample = sample_rows(docs.select("text"), sample_size).select(
        normalise_text("text").alias("text")
    )
    get_table = _build_token_length_table(sample, get_model, table_size).broadcast(
        docs.sparkSession
    )

    def count_batch_tokens(texts: pa.Array) -> np.ndarray:
        pretokens = PreTokens.of(texts)
        lengths = get_table().lookup(pretokens.prints)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = get_model().count(
            pretokens.values.take(misses), pretokens.prints[misses]
        )
        return np.diff(lengths_to_offsets(lengths)[pretokens.first])

    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        make_sliced_udf(count_batch_tokens, "bigint")(normalise_text("text")).alias(
            "n_tokens"
        ),
    )


def _build_token_length_table(
    sample: DataFrame, get_model: Callable[[], PieceModel], size: int
) -> FingerprintTable:
    """Build the lookup table by finding each partition's most frequent pre-tokens and merging them on the driver."""

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fingerprints = counts = lengths = np.empty(0, np.int64)
        for pretokens in (
            PreTokens.of(batch["text"][row_slice])
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            fingerprints, counts, lengths = _most_frequent(
                np.append(fingerprints, pretokens.prints.view(np.int64)),
                np.append(counts, np.ones(len(pretokens.prints), np.int64)),
                np.append(
                    lengths, get_model().count(pretokens.values, pretokens.prints)
                ),
                size,
            )
        yield {"print": fingerprints, "count": counts, "length": lengths}

    partial_counts = map_batches(
        sample.coalesce(_COUNT_TASKS),
        count_pretokens,
        "print bigint, count bigint, length bigint",
    ).toArrow()
    fingerprints, _, lengths = _most_frequent(
        *(column.to_numpy() for column in partial_counts.columns), size
    )
    return FingerprintTable.build(fingerprints.view(np.uint64), lengths)


def _most_frequent(
    fingerprints: np.ndarray, counts: np.ndarray, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    fingerprints, first_indices, inverse = np.unique(
        fingerprints, return_index=True, return_inverse=True
    )
    counts = np.bincount(inverse, counts, len(fingerprints)).astype(np.int64)
    top_indices = np.sort(np.argsort(-counts, kind="stable")[:size])
    return (
        fingerprints[top_indices],
        counts[top_indices],
        lengths[first_indices[top_indices]],
    )
