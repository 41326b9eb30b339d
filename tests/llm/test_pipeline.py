"""Test the pipeline and reports on the sample tables with injected synthetic cases."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from milepost.llm import queries
from milepost.llm.documents import read_table, store_step
from milepost.llm.tokenizing import default_tokenizer
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, random_text
from tests.results import rows


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def write_source(folder, sample, docs):
    pq.write_table(docs, folder / "documents.parquet")
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample}/{name}.parquet"), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_handles_its_injected_case(spark, sample, tmp_path):
    rng = random.Random(13)
    clean_text = random_text(rng, 200)
    benchmark_text = pq.read_table(f"{sample}/benchmark.parquet")["text"][0].as_py()
    # The toxic text and the password are synthetic test data.
    injected_texts = {
        -9: clean_text,
        -8: f"{random_text(rng, 50)} you stupid worthless idiot",
        -7: f"{clean_text} and a little more",
        -6: f"{random_text(rng, 80)} {benchmark_text}",
        -5: "log in with password=hunter2hunter2 today",
        -4: None,
        -3: random_text(rng, 60_000),
    }
    docs = pq.read_table(f"{sample}/documents.parquet")
    extra_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    extra_rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id != -5
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(extra_rows, docs.schema)])
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, docs["doc_id"])
    source = write_source(tmp_path, sample, docs)

    filtered_df = read_table(spark, source, "documents")
    dropped_by_stage = []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        input_df = filtered_df
        filtered_df = store_step(stage(spark, filtered_df, source))
        assert filtered_df.dtypes == input_df.dtypes
        dropped_ids = rows(input_df, "doc_id") - rows(filtered_df, "doc_id")
        assert len(dropped_ids) < 0.2 * len(docs)
        dropped_by_stage.append(
            [doc_id for (doc_id,) in dropped_ids if doc_id and doc_id < -3]
        )
    assert dropped_by_stage == [[-8], [-7], [-6], []]
    redacted = filtered_df.where("doc_id = -5").first()
    assert (redacted.text, redacted.n_chars) == (
        "log in with password=[SECRET] today",
        35,
    )

    tokenizer = Tokenizer.from_file(default_tokenizer())
    token_count_diffs = Counter()
    for row in pack(spark, filtered_df, source).collect():
        token_count_diffs[row.doc_id] += len(row.ids) // 4
    for doc_id, text in filtered_df.select("doc_id", "text").collect():
        token_count_diffs[doc_id] -= len(tokenizer.encode(text or "")) + 1
    assert set(token_count_diffs.values()) == {0}
    assert (
        rows(filtered_df.where("doc_id IN (9001, 9002, 9003)"), "doc_id").total() == 3
    )
    assert max(rows(filtered_df, "doc_id", "text").values()) == 1


def test_pipeline_handles_empty_input(spark, sample, tmp_path):
    empty_table = pq.read_schema(f"{sample}/documents.parquet").empty_table()
    assert corpus_pipeline.run(
        spark, write_source(tmp_path, sample, empty_table)
    ).isEmpty()


def test_record_digests_match_tokenizer(spark, sample):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter()
    start = 0
    for doc in (
        pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        expected[doc["doc_id"], start, len(ids), checksum(ids)] += 1
        start += len(ids)
    assert rows(queries.token_record_digests(spark, sample)) == expected


def test_packed_pieces_match_tokenizer_and_are_contiguous(spark, sample):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter()
    sequence_lengths = Counter()
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected[
                doc["doc_id"], piece_index, start, len(piece), checksum(piece)
            ] += 1
    pieces = queries.packed_pieces(spark, sample).sort("offset").collect()
    assert (
        Counter((p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces)
        == expected
    )
    for piece in pieces:
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 4096 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length


def test_predicts_toxicity_for_held_out_documents(spark, sample):
    labels_df = read_table(spark, sample, "labels")
    predictions = (
        queries.toxicity_scores(spark, sample).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.5
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.05


def test_neural_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    scores_df = queries.language_model_scores(spark, sample)
    totals_df = scores_df.groupBy("held_out", "train_tokens").sum(
        "n_tokens", "base_score", "score"
    )
    (_, train_tokens, token_count, _, _), (*_, base_score, score) = totals_df.sort(
        "held_out"
    ).collect()
    assert train_tokens == token_count
    assert score > base_score


@pytest.mark.parametrize(
    "report",
    [queries.license_matches, queries.quality_verdicts, queries.secret_findings],
)
def test_row_wise_reports_avoid_python_udfs_and_shuffles(spark, sample, report, capsys):
    result_df = report(spark, sample)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert len(result_df.collect()) == read_table(spark, sample, "documents").count()
