"""Token ids as files of length-delimited binary records.

A file is a sequence of records in ascending document order:

    length    unsigned 64 bits, the payload's bytes
    check     unsigned 32 bits, masked CRC-32 of the length
    payload   1 byte flags, 8 bytes document id, then the token ids
    check     unsigned 32 bits, masked CRC-32 of the payload

All numbers are little-endian.  Flag 1 says that the document has an id, flag 2
that token ids take 4 bytes instead of 2.  A checksum is masked by rotating it
15 bits to the right and adding a constant, so that a record holding other
records keeps sound checks.  A newline follows each record.

Spark writes and commits the files, so a lost executor leaves no partial file,
and they may lie in any store that Spark reaches.  The offset index is a table
beside them, made by reading the files back: per record its file, offset, tokens
before it and checksum, so a reader can fetch records in any order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.rows import documents
from rivulet.llm.tokens import encoder, portions, tokenizer_file
from rivulet.streaming.runner import run_location

HAS_ID, WIDE = 1, 2
MASK = 0xA282EAD8
#: Bytes of text that go to one file, which a task reads whole.
FILE_BYTES = 32_000_000


def masked(data: bytes) -> int:
    crc = crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record."""
    wide = len(ids) > 0 and int(ids.max()) > 0xFFFF
    flags = (HAS_ID if doc_id is not None else 0) | (WIDE if wide else 0)
    payload = struct.pack("<Bq", flags, doc_id or 0) + ids.astype("<u4" if wide else "<u2").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload))


def record(data: memoryview, at: int) -> tuple[int | None, np.ndarray, int]:
    """The record at offset ``at``: document id, token ids and the next offset.
    Raises ValueError if a checksum doesn't match."""
    length, check = struct.unpack_from("<QI", data, at)
    if masked(data[at:at + 8]) != check:
        raise ValueError(f"damaged record length at offset {at}")
    payload = data[at + 12:at + 12 + length]
    if masked(payload) != struct.unpack_from("<I", data, at + 12 + length)[0]:
        raise ValueError(f"damaged record at offset {at}")
    flags, doc_id = struct.unpack_from("<Bq", payload)
    ids = np.frombuffer(payload[9:], "<u4" if flags & WIDE else "<u2")
    return doc_id if flags & HAS_ID else None, ids, at + length + 17


def records(data: bytes) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Offset, document id and token ids of each record of a file."""
    view, at = memoryview(data), 0
    while at < len(view):
        doc_id, ids, after = record(view, at)
        yield at, doc_id, ids
        at = after


def write_records(docs: DataFrame, path: str, tokenizer: str, end_id: int, file_bytes: int = FILE_BYTES) -> None:
    """Encodes every text (NULL: empty) with the tokenizer file, appends
    ``end_id`` and writes ``<path>/records`` and the offset index
    ``<path>/index``.

    Documents are ordered by id, NULL ids first; rows with equal ids by a hash
    of their text.  ``file_bytes`` bounds the text in a file, but for a single
    longer document.  An empty table gives no records.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        for batch in portions(batches):
            framed = [frame(i, np.frombuffer(ids + struct.pack("<I", end_id), "<u4"))
                      for i, ids in zip(batch["doc_id"].to_pylist(), tokens.ids_of(batch["text"].to_pylist()))]
            yield pa.RecordBatch.from_arrays([pa.array(framed, pa.binary())], ["record"])

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
               .repartitionByRange(size // file_bytes + 1, "doc_id", "hash")
               .sortWithinPartitions("doc_id", "hash").select("doc_id", "text"))
    # The text writer puts down a string's bytes as they are.
    ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string")).write.text(f"{path}/records")
    _scan(docs.sparkSession, path).write.parquet(f"{path}/index")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/records/part-*").select(
        F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long").alias("file"), "content")


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """The offset index, read from the record files."""
    schema = pa.schema({"file": pa.int64(), "offset": pa.int64(), "doc_id": pa.int64(), "tokens_before": pa.int64(),
                        "n_tokens": pa.int64(), "ids_crc32": pa.int64()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                rows, before = [], 0
                for at, doc_id, ids in records(content.as_buffer()):
                    rows.append((file.as_py(), at, doc_id, before, len(ids), crc32(ids.astype("<u4"))))
                    before += len(ids)
                columns = zip(*rows) if rows else [[]] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    return _files(spark, path).mapInArrow(scan, "file long, offset long, doc_id long, tokens_before long, "
                                                "n_tokens long, ids_crc32 long")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The offset index, with ``start``: the tokens of all documents before."""
    index = spark.read.parquet(f"{path}/index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return index.join(files, "file").withColumn("start", F.col("first") + F.col("tokens_before")).drop("first")


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """``doc_id, ids`` of every record, in an order that ``seed`` decides.
    The index picks the records; each file is read once."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, wanted in zip(batch["content"], batch["wanted"].to_pylist()):
                view = memoryview(content.as_buffer())
                got = [record(view, w["offset"]) for w in wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w["place"] for w in wanted], pa.int64()), pa.array([g[0] for g in got], pa.int64()),
                     pa.array([g[1].astype("i4") for g in got], pa.list_(pa.int32()))], ["place", "doc_id", "ids"])

    wanted = (spark.read.parquet(f"{path}/index")
              .select("file", F.struct("offset", F.xxhash64(F.lit(seed), "file", "offset").alias("place")).alias("at"))
              .groupBy("file").agg(F.collect_list("at").alias("wanted")))
    found = _files(spark, path).join(wanted, "file").select("content", "wanted")
    return found.mapInArrow(fetch, "place long, doc_id long, ids array<int>").orderBy("place").select("doc_id", "ids")


def document_records(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents table as token records and returns, from the files,
    where each document's ids begin, how many there are and their checksum."""
    path = run_location(spark, "token_records")
    write_records(documents(spark, folder), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset")
