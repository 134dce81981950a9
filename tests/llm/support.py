"""Helpers for building small test corpora. All texts, keys and passwords in this package are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = "size row key kept ids digest count n stays signals stratum draw copies family score _key".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two  words ",
    "no\xa0break spaces are\x00part of\x1cwords",
    "Ärger über 漢字 und 🙂 im Text\r\nÄrger über 漢字 und 🙂 im Text\r\n",
    "<s> and </s> and <unk> and <0x41> and ▁marks▁ ▁",
    "x" * 70_000,
    "again " * 300,
    " " * 100 + "far",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    syllables = "ka lo mi tun ser vo ba dri el on".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def prose(seed: object, count: int = 80) -> str:
    """Generate sentences of random words with the stop words, capitalization and punctuation of natural text."""
    rng = random.Random(f"prose {seed}")
    words = [
        rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else w
        for w in generate_random_words(seed, count)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    ]
    return "".join(sentence + rng.choice(" \n") for sentence in sentences).strip()


def documents(
    spark: SparkSession, texts: list, ids=None, langs=None, sources=None
) -> DataFrame:
    columns = [
        list(range(len(texts))) if ids is None else ids,
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    table = pa.table(
        [
            pa.array(values, field.type)
            for values, field in zip(columns, DOCUMENTS_SCHEMA)
        ],
        schema=DOCUMENTS_SCHEMA,
    )
    return spark.createDataFrame(table).repartition(2)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_sample_table(data_root, table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(data_root / scale / f"{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.toArrow().to_pylist()}
