"""Test token record round trips, ordered and shuffled reads, and corruption detection."""

import random
import struct
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from milepost.llm import framing, token_records
from milepost.llm.token_records import read_index, read_records, write_records
from milepost.llm.tokenizing import default_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text

RNG = random.Random(1)
ROWS = [
    (RNG.randrange(10**12), random_text(RNG, RNG.randrange(60))) for _ in range(150)
]
ROWS += [*EDGE_CASE_ROWS, (7, random_text(RNG, 400_000))]


def bitwise_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked_crc32c(data):
    crc = bitwise_crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def decode_token_ids(record):
    return tuple(np.frombuffer(record.ids, "<u4").tolist())


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    session = spark.newSession()
    output_dir = tmp_path_factory.mktemp("token records")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_records(
        make_documents(session, ROWS),
        f"file://{output_dir}",
        default_tokenizer(),
        end_id=2,
    )
    return output_dir


def test_crc32c_matches_published_check_value():
    assert framing.crc32c([b"123456789"]).tolist() == [0xE3069283]


@given(
    st.lists(st.binary(max_size=40) | st.binary(min_size=120, max_size=400), max_size=6)
)
@settings(deadline=None, database=None)
def test_records_match_documented_layout(payloads):
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    records = [
        n + masked_crc32c(n) + payload + masked_crc32c(payload)
        for n, payload in zip(lengths, payloads)
    ]
    assert framing.frame_records(payloads) == records
    assert framing.unframe_records(records, "memory") == payloads


def test_round_trip_returns_all_rows_ordered_by_doc_id(spark, location):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    records = read_records(spark, str(location)).collect()
    assert Counter(
        (record.doc_id, decode_token_ids(record)) for record in records
    ) == Counter(
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in ROWS
    )
    non_null_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [record.doc_id for record in records] == [*non_null_ids, None, None]
    expected_starts = [
        0,
        *accumulate(len(decode_token_ids(record)) for record in records[:-1]),
    ]
    assert [record.start for record in records] == expected_starts
    assert len({record.file for record in records}) > 1


def test_offsets_from_length_prefixes_match_index(spark, location):
    offsets = []
    for path in sorted((location / "shards").iterdir()):
        data, offset = path.read_bytes(), 0
        while offset < len(data):
            offsets.append((path.name, offset))
            offset += (
                struct.unpack_from("<Q", data, offset)[0]
                + framing.RECORD_OVERHEAD_BYTES
            )
        assert offset == len(data)
    index_df = read_index(spark, str(location))
    assert index_df.sort("start").select("file", "offset").collect() == offsets


def test_shuffled_read_is_deterministic_permutation(spark, location):
    ordered, shuffled, same_seed, different_seed = (
        read_records(spark, str(location), seed).select("start", "ids").collect()
        for seed in (None, 1, 1, 2)
    )
    assert ordered != shuffled == same_seed != different_seed
    assert sorted(shuffled) == sorted(different_seed) == ordered


def test_large_token_ids_orphaned_shards_and_corruption(spark, tmp_path):
    docs_df = make_documents(spark, [(1, "a")])
    write_records(docs_df, str(tmp_path), default_tokenizer(), end_id=70_000)
    (shard,) = (tmp_path / "shards").iterdir()
    # Simulate a partial shard left by a lost executor, then a bit flip.
    (tmp_path / "shards" / "000000-lost.tfrecord").write_bytes(b"half a record")
    (record,) = read_records(spark, str(tmp_path)).collect()
    assert decode_token_ids(record)[-1] == 70_000
    with pytest.raises(AnalysisException, match="already exists"):
        write_records(docs_df, str(tmp_path), default_tokenizer(), end_id=2)

    data = bytearray(shard.read_bytes())
    data[13] ^= 1
    shard.write_bytes(data)
    with pytest.raises(PythonException, match="checksum is wrong"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    write_records(
        make_documents(spark, []), str(tmp_path), default_tokenizer(), end_id=2
    )
    assert read_records(spark, str(tmp_path)).collect() == []


def test_unqualified_path_resolves_to_default_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./scratch", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        for path in ("/scratch/x", "viewfs:/scratch/x"):
            assert (
                token_records._shard_folder(spark, path)
                == "viewfs://cluster/scratch/x/shards"
            )
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)
