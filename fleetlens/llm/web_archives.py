"""Web archives: converting the legacy ARC format to WARC, and reading WARC back.

An ARC file is a row of records: one header line of fields separated by spaces,
of which the last is the length of what follows, then that many bytes.  The
first record describes the file and says which version of the header line the
others have.  A WARC record has named fields instead; those that ARC lacks are
derived from what it has: an identifier from the record's place and content,
the type from the address, and digests from the content.

Captures with equal content become one response and revisits that refer to it.
Content is never grouped: only digests are, and the decision is joined back by
the record's place, so that a page that was captured a million times is no
burden for any task.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import materialize

#: Fields of the header line by version, in order.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
#: A WARC file is closed once it holds this many bytes.
FILE_BYTES = 16 << 20
#: Equal contents under this size are all kept: a reference would save nothing.
SMALLEST_REVISITED = 100

#: Every WARC record ends with this; it also separates the records of Spark's text writer.
_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_CAPTURES = (
    "file string, position long, record_id string, type string, date string, url string, ip string, mime string, "
    "truncated boolean, payload_digest string, payload_bytes long"
)


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes, bool]]:
    """(position, header fields, content, truncated) of every record after the first of an ARC file, gzipped or not.

    Addresses may hold spaces: fields are counted from the end of the line.
    A record whose declared length exceeds the file is truncated.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, names = 0, None
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        stop = content.find(b"\n", at)
        stop = len(content) if stop < 0 else stop
        line = content[at:stop].rstrip(b"\r")
        length = line.rpartition(b" ")[2]
        if not length.isdigit():
            raise ValueError(f"no ARC record at byte {at}: {line[:80]!r}")
        start, end = stop + 1, stop + 1 + int(length)
        if names is None:
            names = ARC_FIELDS.get(content[start : start + 1])
            if not line.startswith(b"filedesc:") or names is None:
                raise ValueError(f"no ARC file: {line[:80]!r}")
        else:
            values = line.decode("utf-8", "replace").rsplit(" ", len(names) - 1)
            if len(values) < len(names):
                raise ValueError(f"too few fields at byte {at}: {line[:80]!r}")
            yield at, dict(zip(names, values, strict=True)), content[start:end], end > len(content)
        at = end


def _converted(file: str, position: int, fields: dict[str, str], block: bytes, truncated: bool) -> tuple[list, int]:
    """What WARC needs to know of an ARC record, and where its payload begins."""
    is_response = fields["url"].lower().startswith(("http:", "https:")) and block.startswith(b"HTTP/")
    head = block.find(_END) + len(_END) if is_response and _END in block else 0
    payload = memoryview(block)[head:]
    digest = hashlib.sha256(payload).hexdigest()
    # Early captures may lack the time, or more.
    date = fields["date"][:14]
    date = datetime.strptime(date + "19700101000000"[len(date) :], "%Y%m%d%H%M%S").replace(tzinfo=UTC)
    name = f"{file.rpartition('/')[2]}:{position}:{fields['url']}:{digest}"
    identifier = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
    kind = "response" if is_response else "resource"
    values = [file, position, identifier, kind, date.strftime("%Y-%m-%dT%H:%M:%SZ"), fields["url"], fields["ip"], fields["mime"]]
    return [*values, truncated, digest, len(payload)], head


def _rows(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)], schema)


_CAPTURE_FIELDS = [
    (c, {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[t]) for c, t in (x.split() for x in _CAPTURES.split(", "))
]


def _captures(batches: Iterable[pa.RecordBatch], with_block: bool) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([*_CAPTURE_FIELDS, *([("head", pa.int64()), ("block", pa.binary())] if with_block else [])])
    for batch in batches:
        for file, content in zip(*batch.columns, strict=True):
            rows, held = [], 0
            for position, fields, block, truncated in arc_records(content.as_buffer().to_pybytes()):
                values, head = _converted(file.as_py(), position, fields, block, truncated)
                rows.append([*values, head, block] if with_block else values)
                held += len(block) if with_block else 200
                if held > 1 << 21:
                    yield _rows(rows, schema)
                    rows, held = [], 0
            yield _rows(rows, schema)


def read_arc_files(spark: SparkSession, path: str, with_block: bool = True) -> DataFrame:
    """One row per record of the ARC files under ``path``, with the fields of its WARC equivalent.

    ``block`` is the record's content, whose payload starts at byte ``head``.
    A file that breaks the format fails the read.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(lambda b: _captures(b, with_block), _CAPTURES + (", head long, block binary" if with_block else ""))


def _revisits(captures: DataFrame, smallest: int) -> DataFrame:
    """file, position and the earlier capture that a record repeats; the earliest has the smallest date, then place."""
    known = captures.where(F.col("payload_bytes") >= smallest).where("type = 'response' and not truncated")
    first = F.min(F.struct("date", "file", "position", "record_id", "url")).alias("first")
    originals = known.groupBy("payload_digest").agg(first, F.count("*").alias("copies")).where("copies > 1")
    repeated = known.select("file", "position", "payload_digest").join(originals, "payload_digest")
    return repeated.where("file != first.file or position != first.position").select(
        "file", "position", F.col("first.record_id").alias("refers_to"), F.col("first.url").alias("refers_to_url"), F.col("first.date").alias("refers_to_date")
    )


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A WARC record without its end."""
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return b"".join([b"WARC/1.0\r\n", "".join(lines).encode(), b"Content-Length: %d" % len(block), _END, block])


def _warc_record(row: dict) -> bytes:
    block, is_revisit = row["block"], row["refers_to"] is not None
    is_http = row["type"] == "response"
    fields = {
        "WARC-Type": "revisit" if is_revisit else row["type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"] if row["ip"] not in ("", "-", "0.0.0.0") else None,
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Truncated": "unspecified" if row["truncated"] else None,
        "Content-Type": "application/http; msgtype=response" if is_http else row["mime"],
    }
    if is_revisit:
        # The server's headers are kept; the payload is that of the record referred to.
        block = block[: row["head"]]
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": row["refers_to"], "WARC-Refers-To-Target-URI": row["refers_to_url"]}
        fields |= {"WARC-Refers-To-Date": row["refers_to_date"], "WARC-Truncated": "length"}
    return _record(fields, block)


def _warc_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            if not held:
                info = {"WARC-Type": "warcinfo", "WARC-Date": row["date"], "Content-Type": "application/warc-fields"}
                identifier = uuid.uuid5(uuid.NAMESPACE_URL, "first:" + row["record_id"])
                held.append(_record({**info, "WARC-Record-ID": f"<urn:uuid:{identifier}>"}, b"format: WARC File Format 1.0\r\n"))
            held.append(_warc_record(row))
            size += len(held[-1])
            if size >= FILE_BYTES:
                yield pa.record_batch([pa.array([_END.join(held)], pa.binary())], ["value"])
                held, size = [], 0
    if held:
        yield pa.record_batch([pa.array([_END.join(held)], pa.binary())], ["value"])


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, smallest_revisited: int = SMALLEST_REVISITED) -> None:
    """Write the records of all ARC files under ``arc_path`` as WARC files to the new folder ``warc_path``.

    Web pages become responses, everything else resources.  Of responses with
    equal payloads of at least ``smallest_revisited`` bytes, the earliest stays
    one and the others become revisits of it.  Truncated records are marked and
    never referred to.  A folder without records gives no WARC files.
    """
    seen = materialize(read_arc_files(spark, arc_path, with_block=False), "captures")
    repeats = materialize(_revisits(seen, smallest_revisited), "revisits")
    records = read_arc_files(spark, arc_path).join(repeats, ["file", "position"], "left")
    (
        records.mapInArrow(_warc_files, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", _END.decode())
        .option("maxRecordsPerFile", 1)
        .option("compression", "none")
        .text(warc_path)
    )


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields (in lower case) and content of every record of a WARC file, gzipped or not."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        stop = content.find(_END, at)
        first, *lines = content[at:stop].decode("utf-8", "replace").split("\r\n")
        if stop < 0 or not first.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}: {first[:80]!r}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = stop + len(_END)
        at = start + int(fields["content-length"])
        yield fields, content[start:at]
        if content[at : at + len(_END)] != _END:
            raise ValueError(f"the record before byte {at} does not have its declared length")
        at += len(_END)


_WARC = "record_id string, type string, date string, url string, refers_to string, payload_digest string, http_headers map<string,string>"


def _read_warc(batches: Iterable[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    types = [*[pa.string()] * 6, pa.map_(pa.string(), pa.string()), pa.int64(), *([pa.binary()] if with_payload else [])]
    names = [*(c.split()[0] for c in _WARC.split(", ")), "payload_bytes", *(["payload"] if with_payload else [])]
    schema = pa.schema(list(zip(names, types, strict=True)))
    for batch in batches:
        for content in batch.column(0):
            rows, held = [], 0
            for fields, block in warc_records(content.as_buffer().to_pybytes()):
                is_http = fields.get("content-type", "").startswith("application/http")
                head, _, payload = block.partition(_END) if is_http and _END in block else (b"", b"", block)
                headers = {}
                for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
                    name, _, value = line.partition(":")
                    headers[name.strip().lower()] = value.strip()
                digest = fields.get("warc-payload-digest", "").partition("sha256:")[2] or None
                is_revisit = fields["warc-type"] == "revisit"
                if digest and not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{fields['warc-record-id']} is damaged")
                row = [fields.get(f"warc-{c}") for c in ("record-id", "type", "date", "target-uri", "refers-to")]
                row += [digest, list(headers.items()), None if is_revisit else len(payload)]
                rows.append([*row, None if is_revisit else payload] if with_payload else row)
                held += len(payload) if with_payload else 400
                if held > 1 << 21:
                    yield _rows(rows, schema)
                    rows, held = [], 0
            yield _rows(rows, schema)


def read_warc_files(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the WARC files under ``path``; payloads are checked against their digests.

    Revisits have no payload and no payload_bytes of their own, but the digest
    of the record that ``refers_to`` names.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(lambda b: _read_warc(b, with_payload), _WARC + ", payload_bytes long" + (", payload binary" if with_payload else ""))
