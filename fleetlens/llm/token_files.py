"""Token-id files: one zstandard frame per document and a trailing seek table.

A file holds whole documents in ascending ``doc_id`` order::

    frame ...   a standard zstandard frame per document: its token ids as
                little-endian unsigned integers, with a content checksum
    table       a skippable zstandard frame: one entry per document (doc_id,
                compressed size, number of ids), then the footer (file number,
                CRC-32 of the entries, number of entries, bytes per id, mark)
    tail        an empty skippable frame

Every zstandard decoder reads such a file as one stream of ids.  A reader
that wants single documents reads the table at the end and decompresses only
their frames; the frame's checksum is verified on the way.

Each file is one record of Spark's text writer, whose record separator is
the tail.  So files appear through the writer's commit protocol on any
storage Spark can write to, and a task that runs again leaves no second copy.
Their size is bounded by ``FILE_BYTES`` plus one document.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import slices, utf8_bytes
from fleetlens.llm.tokens import encoder

#: A file is closed once its frames hold this many bytes.
FILE_BYTES = 8 << 20

_SKIPPABLE = 0x184D2A50
_TAIL = struct.pack("<II", _SKIPPABLE, 0)
_FOOTER = struct.Struct("<qIIB4s")
_MARK = b"TOKS"
_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("size", "<u4"), ("ids", "<u4")])


def _file(number: int, frames: list[bytes], entries: list[tuple], width: int) -> bytes:
    table = np.array(entries, _ENTRY).tobytes()
    table += _FOOTER.pack(number, zlib.crc32(table), len(entries), width, _MARK)
    return b"".join(frames) + struct.pack("<II", _SKIPPABLE + 14, len(table)) + table


def seek_table(content: pa.Buffer) -> tuple[int, int, np.ndarray]:
    """File number, bytes per id and entries of a file, read from its end."""
    stop = len(content) - len(_TAIL)
    number, crc, count, width, mark = _FOOTER.unpack(content[stop - _FOOTER.size : stop].to_pybytes())
    table = content[max(0, stop - _FOOTER.size - count * _ENTRY.itemsize) : stop - _FOOTER.size].to_pybytes()
    if mark != _MARK or zlib.crc32(table) != crc:
        raise ValueError("not a token file, or its seek table is damaged")
    return number, width, np.frombuffer(table, _ENTRY, count)


def _written(batches: Iterable[pa.RecordBatch], tokenizer_path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer_path)
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    end = np.array([end_id], encode.dtype).tobytes()
    number = TaskContext.get().partitionId() << 32
    frames, entries, held = [], [], 0
    for batch in batches:
        doc_ids = batch.column(0).to_pylist()
        for start, stop in slices(batch.column(1)):
            ids, at = encode.encode(*utf8_bytes(batch.column(1).slice(start, stop - start)))
            for k, doc_id in enumerate(doc_ids[start:stop]):
                frame = compressor.compress(ids[at[k] : at[k + 1]].tobytes() + end)
                frames.append(frame)
                entries.append((doc_id or 0, doc_id is not None, len(frame), at[k + 1] - at[k] + 1))
                held += len(frame)
                if held >= FILE_BYTES:
                    yield pa.record_batch([pa.array([_file(number, frames, entries, encode.dtype.itemsize)])], ["value"])
                    frames, entries, held, number = [], [], 0, number + 1
    if entries:
        yield pa.record_batch([pa.array([_file(number, frames, entries, encode.dtype.itemsize)])], ["value"])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids, each document closed by ``end_id``.

    Documents go to files in ascending ``doc_id`` order (null first; equal
    ids by text); a null text counts as empty and gives the end id alone.
    An empty table writes no token files.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    (
        ordered.mapInArrow(lambda batches: _written(batches, tokenizer_path, end_id), "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", _TAIL.decode("ascii"))
        .option("maxRecordsPerFile", 1)
        .option("compression", "none")
        .text(path)
    )


def _read(batches: Iterable[pa.RecordBatch], wanted: list[int] | None) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for content in batch.column(0):
            raw = content.as_buffer()
            number, width, entries = seek_table(raw)
            ends = np.cumsum(entries["size"].astype(np.int64))
            ids_before = np.cumsum(entries["ids"].astype(np.int64)) - entries["ids"]
            chosen = np.arange(len(entries))
            if wanted is not None:
                chosen = np.flatnonzero(np.isin(entries["doc_id"], wanted) & (entries["has_id"] == 1))
            for part in np.array_split(chosen, len(chosen) // 1000 + 1):
                ids = []
                for k in part.tolist():
                    frame = raw[int(ends[k] - entries["size"][k]) : int(ends[k])]
                    ids.append(np.frombuffer(decompressor.decompress(frame), f"<u{width}").astype("<u4").tobytes())
                yield pa.record_batch(
                    [
                        pa.array(entries["doc_id"][part].astype(np.int64), mask=entries["has_id"][part] == 0),
                        pa.array(np.full(len(part), number, np.int64)),
                        pa.array(ids_before[part].astype(np.int64)),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "file", "ids_before", "ids"],
                )


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of the files under ``path``, or only those in ``doc_ids``; other frames stay compressed.

    Columns: doc_id, file (numbers that follow the files' order), ids_before
    (ids of the file's earlier documents) and ids (binary, little-endian
    unsigned 32-bit).
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(lambda batches: _read(batches, doc_ids), "doc_id long, file long, ids_before long, ids binary")
