"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the remaining documents and the source table directory. All stages
except the last preserve the input columns, regardless of their names. Every stage processes texts
of any length without truncation, passes null ids through, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from milepost.llm import decontamination, packing, secret_scan, toxicity
from milepost.llm.documents import read_table, store_step
from milepost.llm.jaccard import JaccardJoin
from milepost.llm.queries import PACKING_END_ID, toxicity_model
from milepost.llm.tokenizing import default_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the source's labelled documents.

    Null and empty texts are kept, as are all duplicates of a non-toxic row.
    """
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% Jaccard similarity of five-word shingles.

    Duplicate rows are kept once. Null and empty texts match nothing, so they are kept. If matching
    texts share an id, the one with the smaller hash is kept.
    """
    return JaccardJoin(docs).representatives()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and recompute ``n_chars`` if the column exists.

    No rows are dropped. A null text stays null, and its ``n_chars`` becomes null.
    """
    redacted = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a packed sequence.

    A null or empty text yields one chunk containing only the end token id. Duplicate rows are
    packed separately.
    """
    return packing.pack_pieces(
        packing.split_into_pieces(docs, default_tokenizer(), PACKING_END_ID)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store_step(stage(spark, docs, sf_dir))
    return docs
