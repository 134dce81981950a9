import os
import random
from functools import reduce
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from curbside.llm import pieces, queries
from curbside.llm.max_plus import best_path, multiply, transfer_matrix
from curbside.llm.piece_codec import (
    decode_documents,
    encode_documents,
    encode_and_verify,
)
from curbside.llm.pieces import DEFAULT_MODEL, PieceModel, load_model
from curbside.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_table,
    add_conflicting_columns,
)

HARD_TEXTS = [
    "a" * 333,
    " " * 211 + "b",
    "=-" * 150,
    "thethereinthen" * 30,
    "漢字🙂é" * 60,
    prose(1),
    "x);\r\n" * 50,
]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def test_token_counts_match_sentencepiece_on_sample_table(spark, data_root, library):
    counts_by_id = collect_by_id(queries.token_counts(spark, str(data_root / "sf0.01")))
    for row in read_sample_table(data_root, "documents"):
        num_tokens = len(library.encode(row["text"]))
        assert list(counts_by_id[row["doc_id"]].values())[1:] == [
            len(row["text"].encode()),
            num_tokens,
            num_tokens > 4096,
        ]


@pytest.mark.parametrize("table_size", [0, 5, 1000])
def test_edge_case_token_counts_are_independent_of_table_size(
    spark, library, table_size
):
    texts = [*EDGE_CASE_TEXTS, *HARD_TEXTS] * 2
    doc_ids = [None, *range(1, len(texts) // 2)] * 2
    actual = count_tokens(
        add_conflicting_columns(documents(spark, texts, doc_ids)), table_size=table_size
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_count_tokens_does_not_shuffle(spark, data_root):
    counts_df = count_tokens(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_encoding_is_correct_with_undersized_cache(model_file, library, monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_SLOTS", 16)
    model = PieceModel(model_file.read_bytes())
    for seed in (1, 2, 1, 2):
        assert model.encode(pa.array([f" {prose(seed)}", ""])).to_pylist() == [
            library.encode(prose(seed)),
            [],
        ]


def test_encoding_matches_sentencepiece_and_round_trips_on_sample_table(
    spark, data_root, library
):
    encoded_by_id = collect_by_id(queries.piece_ids(spark, str(data_root / "sf0.01")))
    for row in read_sample_table(data_root, "documents"):
        token_ids = library.encode(row["text"])
        assert list(encoded_by_id[row["doc_id"]].values())[1:] == [
            len(token_ids),
            token_ids,
            True,
        ]


@pytest.mark.parametrize("chunk_chars", [37, 2000])
def test_chunked_encoding_matches_sentencepiece_on_edge_cases(
    spark, library, chunk_chars
):
    texts = [
        text and text[: 100 * chunk_chars]
        for text in (*EDGE_CASE_TEXTS, *HARD_TEXTS, prose(2, 900))
    ] * 2
    doc_ids = [*range(len(texts) // 2 - 1), None] * 2
    encoded_rows = encode_and_verify(
        add_conflicting_columns(documents(spark, texts, doc_ids)),
        chunk_chars=chunk_chars,
    ).collect()
    expected = [
        (doc_id, library.encode(text or ""), "▁" not in (text or ""))
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert sorted(
        ((row.doc_id, row.ids, row.round_trip) for row in encoded_rows), key=repr
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("chunk_chars", [1, 3, 16, 150])
def test_best_path_matches_sentencepiece_token_boundaries(
    model_file, library, chunk_chars
):
    model = PieceModel(model_file.read_bytes())
    for original in HARD_TEXTS:
        text = f" {original}"
        chunk_starts = range(0, len(text), chunk_chars)
        path = best_path(
            [
                transfer_matrix(model, text, start, min(start + chunk_chars, len(text)))
                for start in chunk_starts
            ]
        )
        token_ids = [
            token
            for entry_state, exit_state in path
            for token in model.encode_fragment(text[entry_state[0] : exit_state[0]])
        ]
        assert token_ids == library.encode(original)


def test_max_plus_product_is_associative_and_best_path_is_optimal():
    rng = random.Random(0)
    matrices = [
        {(a, b): rng.randint(0, 99) for a in range(4) for b in range(4) if a != b}
        for _ in range(11)
    ]
    product = reduce(multiply, matrices)
    assert (
        multiply(reduce(multiply, matrices[:3]), reduce(multiply, matrices[3:]))
        == product
    )
    path = best_path(matrices)
    assert [step[1] for step in path[:-1]] == [step[0] for step in path[1:]]
    assert sum(matrix[step] for matrix, step in zip(matrices, path)) == max(
        product.values()
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model_file, library):
    rng = random.Random(0)
    sequences = [
        [],
        [1, 272, 2],
        [0, 272],
        [35, 272],
        [259, 272],
        [198],
        [198, 172],
        [243, 162, 272],
    ]
    sequences += [
        rng.choices(range(min_id, 32_000), k=9)
        for min_id in (0, 259)
        for _ in range(40)
    ]
    model = PieceModel(model_file.read_bytes())
    for token_ids in sequences:
        assert model.decode(
            pa.array([token_ids], pa.list_(pa.int32()))
        ).to_pylist() == [library.decode(token_ids)]
    invalid_ids_df = spark.createDataFrame(
        [(1, None), (2, [272, None, -1, 32_000])], "doc_id bigint, ids array<int>"
    )
    assert sorted(decode_documents(invalid_ids_df).collect()) == [
        (1, ""),
        (2, library.decode([272, 0, 0, 0])),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        count_tokens(docs).collect()
        == decode_documents(encode_documents(docs)).collect()
        == []
    )


def test_load_model_rejects_model_that_removes_whitespace(spark, model_file, tmp_path):
    # The appended bytes enable the model's option to remove extra whitespace.
    (tmp_path / "other.model").write_bytes(
        model_file.read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="identity normalisation"):
        load_model(spark, str(tmp_path / "other.model"))


def test_invalid_utf8_encodes_as_replacement_character(spark):
    # Synthetic, deliberately corrupted texts; the second is long enough to be chunked.
    corrupted_texts = [b"a \xff b", b"cut \xe6\xbc off \xc3" * 20]
    docs = spark.createDataFrame(
        list(enumerate(corrupted_texts)), "doc_id bigint, text binary"
    )
    encoded_df = encode_documents(
        docs.selectExpr("doc_id", "string(text) AS text"), chunk_chars=50
    )
    decoded_texts = [row.text for row in sorted(decode_documents(encoded_df).collect())]
    assert decoded_texts == [text.decode(errors="replace") for text in corrupted_texts]
