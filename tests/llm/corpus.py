"""Small synthetic corpora, and edge-case rows that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "key",
    "size",
    "count",
    "score",
    "n_words",
    "start",
    "spans",
    "a.b",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "Ünï ÇODE 字字 😀 a b c d \x00 \x1c <|endoftext|> it's"),
    (9006, "a row that comes twice"),
    (9006, "a row that comes twice"),
    (9007, "one text of an id"),
    (9007, "and quite another"),
    (None, "a text without an id"),
    (None, None),
    (-5, "\nleading and trailing breaks\n"),
]


def make_documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame, with extra columns to test name collisions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random three-syllable words."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    word_ids = (rng.randrange(vocab_size) for _ in range(count))
    return [
        "".join(syllables[n * 7919 // 70**i % 70] for i in range(3)) for n in word_ids
    ]


def random_text(rng: random.Random, count: int, vocab_size: int = 5000) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, count, vocab_size))
