"""Per-row reports that run each operator with production settings on a DataFrame or table directory."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from milepost.llm import (
    decontamination,
    language_model,
    licenses,
    packing,
    periodic_runs,
    quality,
    secret_scan,
    token_records,
    toxicity,
)
from milepost.llm.conversation_repair import ConversationRepair
from milepost.llm.curriculum import Curriculum
from milepost.llm.documents import in_fold, read_table
from milepost.llm.expressions import count
from milepost.llm.jaccard import JaccardJoin, SimilarityConfig
from milepost.llm.tokenizing import default_tokenizer
from milepost.sources.scratch import new_scratch_path

RECORD_END_ID = 2
PACKING_END_ID = 1
# (number of folds, index of the fold held out from training)
LANGUAGE_MODEL_FOLD = (7, 2)
TOXICITY_FOLD = (5, 0)


def token_record_digests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token records, and report each record as it is read back."""
    location = output or new_scratch_path(spark)
    docs = read_table(spark, source, "documents")
    token_records.write_records(docs, location, default_tokenizer(), RECORD_END_ID)
    return token_records.read_records(spark, location).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents connected by at least 90% Jaccard similarity of their three-word shingles."""
    docs = read_table(spark, source, "documents")
    return JaccardJoin(docs, SimilarityConfig(shingle_words=3, percent=90)).components()


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's placement."""
    docs = read_table(spark, source, "documents")
    pieces = packing.split_into_pieces(docs, default_tokenizer(), PACKING_END_ID)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        count("hit_words").alias("n_hit"),
        count("item_ids").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def license_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return licenses.scan_licenses(read_table(spark, source, "documents"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under models trained on six of the seven folds."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = language_model.fit_language_model(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_model(spark: SparkSession, source: str) -> toxicity.ToxicityModel:
    """Train the toxicity network on the labels outside the held-out fold."""
    labels = read_table(spark, source, "labels").filter(~in_fold(*TOXICITY_FOLD))
    return toxicity.fit_toxicity(read_table(spark, source, "documents"), labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_table(spark, source, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, source)).select(
        "doc_id",
        in_fold(*TOXICITY_FOLD).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return quality results per document; ``base_failed`` flags short or repetitive text."""
    too_repetitive = array_contains("failed_rules", "repeated_word_share")
    return quality.assess_quality(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        ((col("n_words") < quality.MIN_WORDS) | too_repetitive).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return the secrets in each document, with counts and a digest of the pattern-based findings.

    A pattern's span covers the full match, so an assignment's span starts at the variable name.
    """
    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(
        read_table(spark, source, "documents"), names=True
    ).select(
        "doc_id",
        *(count(_filter_spans_by_kind(kind)).alias(f"n_{kind}") for kind in kinds),
        sha2(_listed(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _listed(col("spans")).alias("spans"),
    )


def curriculum_usage(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's usage in a corpus-sized training mix, capped at three epochs.

    Averaged over training, source weights cycle through 1, 2 and 3 by source number. All sources
    start with equal weight and diverge linearly.
    """
    weight = col("source_no") % 3 + 1
    schedule = array(lit(2), 2 * weight - 2)
    return Curriculum(read_table(spark, source, "documents"), schedule).usage()


def repair_report(conversations: DataFrame, expected: DataFrame) -> DataFrame:
    """Report the faults, minimum-cost repair and result digest for each ``expected`` conv_id.

    A conversation with no rows gets zero counts, an empty audit and the digest of the empty string.
    """
    repair = ConversationRepair(conversations)
    report = expected.select("conv_id").distinct()
    for df in (repair.report(), repair.digests()):
        join_condition = col("conv_id").eqNullSafe(col("repaired"))
        report = report.join(
            df.withColumnRenamed("conv_id", "repaired"), join_condition, "left"
        )
        report = report.drop("repaired")
    defaults = dict.fromkeys(report.columns[1:], 0)
    return report.fillna(
        defaults | {"audit": "", "repaired_sha256": sha256().hexdigest()}
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Summarize each document's periodic runs of at least twelve words.

    Returns the run count, the longest run, and digests of the runs and the collapsed text.
    """
    lengths = col("runs.length")
    longest = get("runs", (array_position(lengths, array_max(lengths)) - 1).cast("int"))
    lines = transform(
        "runs",
        lambda run: format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    return (
        periodic_runs.find_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            count("runs").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            sha2(array_join(lines, ""), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _listed(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
