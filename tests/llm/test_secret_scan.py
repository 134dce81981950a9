import base64
import bz2
import gzip
import hashlib
import lzma
import zlib
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm import queries, secret_scan
from curbside.llm.decoding import DecodedSegment
from curbside.llm.secret_scan import find_secrets, redact, redact_secrets, scan_secrets
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_table,
    add_conflicting_columns,
)

# Fake credentials, used only in tests.
PASSWORD = "password=not-a-real-1"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def b64(data):
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def percent(data):
    return "".join(
        f"%{byte:02X}" for byte in (data.encode() if isinstance(data, str) else data)
    )


ENCODED_SECRETS = {
    "url": quote(PASSWORD),
    "url url url": quote(quote(quote(PASSWORD))),
    "unicode": "".join(f"\\u{ord(character):04x}" for character in PASSWORD),
    "unicode unicode": "pass​word&amp;#61;ｎot-a-real-1",
    "base64": b64(PASSWORD),
    "base64 base64 base64": b64(b64(b64(PASSWORD))),
    "url base64 url": percent(b64(percent(PASSWORD))),
    "url unicode": quote("pass​") + PASSWORD[4:],
    "base64 gzip": b64(
        gzip.compress(f"{'filler ' * 99}{PASSWORD} and more".encode(), mtime=0)
    ),
    "url zlib": percent(zlib.compress(PASSWORD.encode())),
    "base64 bzip2 base64 xz": b64(
        bz2.compress(b64(lzma.compress(f"{PASSWORD} ".encode() * 50)).encode())
    ),
}


@pytest.mark.parametrize("layers", ENCODED_SECRETS)
def test_encoded_secret_maps_to_span_in_original_text(layers):
    text = f"Ärger 🙂\nbefore {ENCODED_SECRETS[layers]} after"
    assert ("assign", 15, len(text) - 6, tuple(layers.split())) in find_secrets(text)
    assert redact(text) == "Ärger 🙂\nbefore [SECRET] after"


def test_finds_secrets_in_zstandard_utf16_and_base64_url_path():
    compressed = b64(
        zstandard.compress(
            f"pass sword password-less word=not {PASSWORD} ".encode() * 9
        )
    )
    assert ("base64", "zstd") in [secret.layers for secret in find_secrets(compressed)]
    assert [
        secret.layers for secret in find_secrets(b64(PASSWORD.encode("utf-16-le")))
    ] == [("base64", "unicode")]
    url = (
        "https://example.org/a/"
        + base64.urlsafe_b64encode(f"???>>>{ACCESS_KEY}".encode()).decode()
    )
    assert [secret.kind for secret in find_secrets(url)] == ["access"]


def test_span_covers_only_the_secret_in_line_wrapped_base64():
    text = base64.encodebytes(f"{'x' * 50} {ACCESS_KEY} {'y' * 90}".encode()).decode()
    # Bytes 51 to 71 are encoded by base64 characters 68 to 95, and a line break follows the 76th character.
    assert find_secrets(text) == [("access", 68, 96, ("base64",))]


def test_decompression_bomb_is_reported_as_opaque(monkeypatch):
    monkeypatch.setattr(secret_scan, "ALLOWANCE", 10_000)
    gzip_bomb = b64(gzip.compress(gzip.compress(b"z" * 10**7)))
    assert find_secrets(f"{gzip_bomb} {b64(ACCESS_KEY)}") == [
        ("opaque", 0, len(gzip_bomb), ("base64",)),
        ("access", len(gzip_bomb) + 1, len(gzip_bomb) + 29, ("base64",)),
    ]


def test_search_terminates_on_decoding_cycle(monkeypatch):
    def reverse_text(text, _budget):
        yield DecodedSegment("mirror", text[::-1], lambda *_: (0, len(text)))

    monkeypatch.setattr(secret_scan, "unwrap", reverse_text)
    assert find_secrets(PASSWORD[::-1]) == [("assign", 0, 21, ("mirror",))]


TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "abc",
    "0123456789ab",
    "AKIA",
    "ABCDEFGH",
    "%3D",
    "é",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    )
)
def test_plaintext_findings_match_brute_force_and_spans_are_in_bounds(text):
    secrets = find_secrets(text)
    assert [
        secret[:3] for secret in secrets if not secret.layers
    ] == brute_force.find_plaintext_secrets(text)
    assert all(0 <= secret.start < secret.end <= len(text) for secret in secrets)


def test_minimum_match_lengths():
    texts = [
        "token=abcde",
        "token=abcdeg",
        "AKIA" + "G" * 15,
        "AKIA" + "G" * 16,
        "f" * 23,
        "f" * 24,
    ]
    assert [len(find_secrets(text)) for text in texts] == [0, 1, 0, 1, 0, 1]


def test_matches_brute_force_on_sample_table(spark, data_root):
    results = collect_by_id(queries.secret_spans(spark, str(data_root / "sf0.1")))
    for row in read_sample_table(data_root, "documents", "sf0.1"):
        secrets = brute_force.find_plaintext_secrets(row["text"])
        serialized_spans = ",".join(":".join(map(str, secret)) for secret in secrets)
        counts = [
            sum(secret[0] == kind for secret in secrets)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert list(results[row["doc_id"]].values())[1:] == [
            *counts,
            digest,
            serialized_spans,
            0,
        ]


def test_spark_scan_and_redaction_match_local_results_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, *ENCODED_SECRETS.values(), "word " * 50_000 + PASSWORD]
    docs = add_conflicting_columns(
        documents(spark, texts * 2, [None, *range(1, len(texts))] * 2)
    )
    scanned_rows = scan_secrets(docs).collect()
    assert len(scanned_rows) == 2 * len(texts)
    for doc_id, secrets in scanned_rows:
        assert [
            (*secret[:3], tuple(secret.layers)) for secret in secrets
        ] == find_secrets(texts[doc_id or 0] or "")
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert all(
        row.text == (texts[row.doc_id or 0] and redact(texts[row.doc_id]))
        for row in redacted_df.collect()
    )
    assert scan_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()
    assert scan_secrets(documents(spark, [])).collect() == []
