"""Store token ids as files of framed binary records, with an offset index for random access.

A location contains ``shards/``, with one record per document (see ``framing``), and the Parquet
table ``index/``. A payload is the document's ids as little-endian unsigned integers of ``id_bytes``
bytes: two if the vocabulary allows, otherwise four.

Each task attempt writes a uniquely named shard, which is read only if the index committed by Spark
references it. This makes writes safe under executor loss and speculative execution. Tasks open
shards through ``pyarrow.fs``, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from os import PathLike

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64
from pyspark.sql.types import BinaryType, StructField, StructType

from milepost.llm import framing
from milepost.llm.documents import select_id_and_text
from milepost.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder
from milepost.llm.words import (
    binary_array,
    lengths_to_offsets,
    split_by_size,
    iter_equal_runs,
    iter_text_chunks,
)
from milepost.sources.files import FileSystem

_INDEX_SCHEMA = (
    "doc_id long, shard long, file string, offset long, n_tokens long, id_bytes long, "
    "start_in_shard long"
)


def write_records(
    docs: DataFrame, location: str, tokenizer: str | PathLike, end_id: int
) -> None:
    """Tokenize every text, append ``end_id``, and write the records sorted by ``doc_id``.

    A null or empty text produces a record containing only ``end_id``. Every input row gets a
    record: null ids sort last, and rows with the same id are ordered by a hash of their text. Empty
    input produces an empty index. There is one shard per shuffle partition. The write fails if the
    location already has an index. Each text is tokenized whole, so a task needs memory of some tens
    of times the size of the longest text.
    """
    encoder = TextEncoder(docs.sparkSession, tokenizer, end_id)
    # Use the input partition id as the last sort key so heavily duplicated rows can span shards.
    sorted_docs = (
        select_id_and_text(docs)
        .withColumn("origin", spark_partition_id())
        .orderBy(asc_nulls_last("doc_id"), xxhash64("text"), "origin")
    )
    folder = _shard_folder(docs.sparkSession, location)
    index = sorted_docs.mapInArrow(
        partial(_write_shard, encoder, folder), _INDEX_SCHEMA
    )
    index.write.parquet(f"{location}/index")


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the record index and add ``start``, the number of tokens in all preceding records."""
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{location}/index")
    preceding_tokens = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shard_starts = (
        index.groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("shard", preceding_tokens.alias("start"))
    )
    return (
        index.join(shard_starts, "shard")
        .withColumn("start", col("start") + col("start_in_shard"))
        .drop("start_in_shard")
    )


def read_records(
    spark: SparkSession, location: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Return the index with each record's validated ``ids``, as little-endian uint32 values.

    Records are returned in write order or, given a seed, in a reproducible random order. Only the
    index is shuffled; the ids are fetched by offset. A corrupt record fails the job.
    """
    index = read_index(spark, location)
    sort_keys = ["shard", "offset"]
    if shuffle_seed is not None:
        sort_keys.insert(0, xxhash64(lit(shuffle_seed), "start"))
    # Index rows are far smaller than their records, so partition by shard count, not index size.
    n_partitions = max(len(index.inputFiles()), 1)
    schema = StructType([*index.schema, StructField("ids", BinaryType())])
    return (
        index.repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_fetch_records, _shard_folder(spark, location)), schema)
    )


def _shard_folder(spark: SparkSession, location: str) -> str:
    """Return the shard directory on the index's file system, normalized for ``pyarrow.fs``."""
    uri = FileSystem(spark, str(location)).qualified(f"{location}/shards")
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:(//)?", "", uri))


def _write_shard(
    encoder: TextEncoder, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = iter_text_chunks(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"{shard:06d}-{uuid.uuid4().hex}.tfrecord"
    id_bytes = 2 if encoder.largest_id < 2**16 else 4
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    tokens_written = 0
    with filesystem.open_output_stream(f"{path}/{file_name}") as out:
        for chunk in chain([first_chunk], chunks):
            ids, bounds = encoder.encode(chunk["text"])
            records = framing.frame_records(
                binary_array(ids.astype(f"<u{id_bytes}"), bounds).to_pylist()
            )
            offsets = out.tell() + lengths_to_offsets(
                np.array([len(record) for record in records])
            )
            out.write(b"".join(records))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": pa.repeat(shard, len(chunk)),
                    "file": pa.repeat(file_name, len(chunk)),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(bounds),
                    "id_bytes": pa.repeat(id_bytes, len(chunk)),
                    "start_in_shard": tokens_written + bounds[:-1],
                }
            )
            tokens_written += len(ids)


def _fetch_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for chunk in split_by_size(batch, _record_sizes(batch)):
            payloads = framing.unframe_records(
                list(_read_ranges(filesystem, path, chunk)), folder
            )
            ids = np.frombuffer(b"".join(payloads), f"<u{chunk['id_bytes'][0].as_py()}")
            bounds = lengths_to_offsets(chunk["n_tokens"].to_numpy())
            yield chunk.append_column(
                "ids", binary_array(ids.astype(TOKEN_ID_DTYPE), bounds)
            )


def _record_sizes(index: pa.RecordBatch) -> np.ndarray:
    return (
        index["n_tokens"].to_numpy() * index["id_bytes"].to_numpy()
        + framing.RECORD_OVERHEAD_BYTES
    )


def _read_ranges(
    filesystem: fs.FileSystem, path: str, index: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield the record for each index row, fetching contiguous records of a shard in one read."""
    offsets = index["offset"].to_numpy()
    bounds = lengths_to_offsets(_record_sizes(index))
    range_keys = np.rec.fromarrays([index["shard"].to_numpy(), offsets - bounds[:-1]])
    for start, end in iter_equal_runs(range_keys):
        range_bounds = (bounds[start : end + 1] - bounds[start]).tolist()
        with filesystem.open_input_file(
            f"{path}/{index['file'][start].as_py()}"
        ) as shard_file:
            data = shard_file.read_at(range_bounds[-1], int(offsets[start]))
        yield from (
            data[left:right] for left, right in zip(range_bounds, range_bounds[1:])
        )
