"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "spans",
    "score",
    "ids",
    "node",
    "length",
    "start",
    "first",
    "nth",
    "touched",
    "a.b",
)

_SYLLABLES = (
    "an",
    "ble",
    "ea",
    "ed",
    "er",
    "he",
    "in",
    "ing",
    "ly",
    "nd",
    "or",
    "ou",
    "sh",
    "th",
    "tion",
    "wh",
)


def generate_text(
    seed: object, num_words: int, syllables: tuple[str, ...] = _SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_documents(long_doc_words: int = 60_000) -> list[tuple]:
    """Return (doc_id, text) rows with nulls, empty and very long texts, duplicate rows and ids, and extreme ids."""
    return [
        (-(2**63), None),
        (2**63 - 1, ""),
        (1001, " \t\r\n\x0b\x0c"),
        (1002, "Übermäßig 日本語 текст 😀\x00 İ"),
        (1003, generate_text("long", long_doc_words)),
        (1004, generate_text("twice", 120)),
        (1004, generate_text("twice", 120)),
        (1005, generate_text("one", 120)),
        (1005, generate_text("other", 120)),
        (None, generate_text("nameless", 120)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows, adding the standard columns and `CONFLICTING_COLUMNS`."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    standard_cols = {
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(standard_cols | dict.fromkeys(CONFLICTING_COLUMNS, lit("x")))
    )


def read_sample_texts(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
