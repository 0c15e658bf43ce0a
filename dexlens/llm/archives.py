"""Web archives packaged as ZIP files: writing, and reading records by byte range.

Each package holds ``archive/data.warc.gz``, one gzip member per record, and
``indexes/index.jsonl``, with each record's place in it. Both are stored, not
compressed again, so a record lies at a known place of the package. The reader
parses the central directory, or its ZIP64 form, finds the stored members, reads the
indexes and then only the ranges that hold records; nothing is extracted.

Packages of other writers are read as well: several archives of any name below
``archive/``, records compressed or plain, and CDXJ indexes, also compressed ones.

Payloads that repeat are written once. Of records with equal payloads of a minimum
size, the one with the largest id is a response and the others are revisits that
name it. Equal payloads are matched by digest, and a payload that a third of all
pages share is spread over many tasks by adaptive execution.

Defined cases: a null payload is empty. Rows that repeat the largest id are all
responses. Null ids are kept; they are revisits of any known id. An empty table writes no package.
Records of other writers have no page id; their digest is computed where they state none in SHA-1.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.llm.files import new_file, open_file, read_range
from dexlens.session import checkpoint_root

LEAST_SHARED_BYTES = 1000
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 8 << 20
DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
DATE = "2025-01-01T00:00:00Z"


def with_revisits(pages: DataFrame, page_id: str, payload: str, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Adds ``refers_to``: the id whose record holds the same payload, or null for a response."""
    digest = F.sha1(F.coalesce(F.col(payload), F.lit("")).cast("binary"))
    shared = F.octet_length(payload) >= least_bytes
    owners = pages.where(shared).select(digest.alias("_digest"), F.col(page_id).alias("_id")).groupBy("_digest").agg(
        F.max("_id").alias("_owner"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    # Small payloads get keys that match nothing, so they don't gather in one task.
    key = F.when(shared, digest).otherwise(F.hex(F.xxhash64(page_id, payload)))
    refers_to = F.when(~F.col(page_id).eqNullSafe(F.col("_owner")), F.col("_owner"))
    return pages.withColumn("_digest", key).join(owners, "_digest", "left").withColumn("refers_to", refers_to).drop("_digest", "_owner")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A WARC record; a revisit keeps the response's headers but not its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(c if c.isprintable() and c != " " else "%%%02X" % min(ord(c), 255) for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _sha1(stated: str) -> str | None:
    """A stated SHA-1 digest, in base 32 or 16, as hex digits; None for others."""
    kind, _, digest = stated.partition(":")
    if kind.lower() != "sha1":
        return None
    return digest.lower() if len(digest) == 40 else base64.b32decode(digest.upper()).hex()


def parse_record(data: bytes) -> dict:
    """``page_id, record_type, refers_to, url, payload_bytes, payload_digest, payload``; checks the stated digest of a payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head.split(b"\r\n")[1:])
    block = rest[:int(fields["content-length"])]
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        lines, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(lines.split(b"\r\n")[1:])
    revisit, digest = fields["warc-type"] == "revisit", _sha1(fields.get("warc-payload-digest", ""))
    size = int(http["content-length"]) if revisit and "content-length" in http else None if revisit else len(payload)
    if not revisit:
        found = hashlib.sha1(payload).hexdigest()
        # A digest may cover the payload before it was cut into chunks.
        if digest not in (None, found) and "transfer-encoding" not in http:
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        digest = digest or found

    def page(name: str) -> int | None:
        value = fields.get(name, "")
        return int(value[len("<urn:page:"):-1]) if value.startswith("<urn:page:") and value != "<urn:page:>" else None

    return {"page_id": page("warc-record-id"), "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"),
            "url": fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Writes packages into ``folder``; returns the ``path`` of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[(v.as_py() for v in column) for column in batch.columns]))
        row = next(rows, None)
        while row:
            path, stream = new_file(folder, ".wacz")
            with stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
                index, at = [], 0
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row and at < package_bytes:
                        page, address, text, refers_to = row
                        member = gzip.compress(record(page, address, (text or "").encode(), refers_to), 3, mtime=0)
                        data.write(member)
                        index.append(json.dumps({"page": page, "offset": at, "length": len(member)}))
                        at, row = at + len(member), next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.record_batch({"path": [path]})

    checkpoint_root(pages.sparkSession)
    rows = with_revisits(pages.select(F.col(page_id).cast("long").alias("page"), F.col(url).alias("url"), F.col(payload).alias("payload")), "page", "payload")
    return rows.select("page", "url", "payload", "refers_to").mapInArrow(run, "path string").checkpoint()


def members(stream) -> dict[str, tuple[int, int]]:
    """``(start, size)`` of the data of each stored member of a ZIP file, by name."""
    total = stream.size()
    tail_at = max(0, total - 65557)
    tail = read_range(stream, tail_at, total - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    entries, size, at = struct.unpack("<HII", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        wide = read_range(stream, struct.unpack("<Q", tail[end - 12:end - 4])[0], 56)
        entries, size, at = struct.unpack("<QQQ", wide[32:56])
    directory, found, i = read_range(stream, at, size), {}, 0
    for _ in range(entries):
        method, = struct.unpack("<H", directory[i + 10:i + 12])
        packed, full, name_n, extra_n, note_n = struct.unpack("<IIHHH", directory[i + 20:i + 34])
        header, = struct.unpack("<I", directory[i + 42:i + 46])
        name = directory[i + 46:i + 46 + name_n].decode()
        extra = directory[i + 46 + name_n:i + 46 + name_n + extra_n]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, only for the fields that are full
                wide = list(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full = wide.pop(0) if full == 0xFFFFFFFF else full
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0:
            local_name, local_extra = struct.unpack("<HH", read_range(stream, header + 26, 4))
            found[name] = (header + 30 + local_name + local_extra, packed)
        i += 46 + name_n + extra_n + note_n
    return found


def _unpacked(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def record_places(stream) -> list[tuple[int, int]]:
    """``(start, length)`` in the package of each record that its indexes name, in ascending order."""
    found, places = members(stream), set()
    archives = {name.removeprefix("archive/"): start for name, (start, _) in found.items() if name.startswith("archive/")}
    for name, place in found.items():
        if not name.startswith("indexes/") or name.endswith(".idx"):  # the latter only point into other indexes
            continue
        for line in _unpacked(read_range(stream, *place)).splitlines():
            entry = json.loads(line[line.index(b"{"):]) if b"{" in line else {}
            if "offset" in entry:
                archive = entry.get("filename", DATA).removeprefix("archive/")
                if archive not in archives:
                    raise ValueError(f"no stored archive {archive}")
                places.add((archives[archive] + int(entry["offset"]), int(entry["length"])))
    return sorted(places)


def read_archives(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the packages named in ``path``, as :func:`parse_record` gives it."""
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with open_file(path) as stream:
                groups = []
                for start, length in record_places(stream):
                    if not groups or start + length - groups[-1][0][0] > range_bytes:
                        groups.append(([], []))
                    groups[-1][0].append(start)
                    groups[-1][1].append(length)
            yield pa.record_batch({"path": pa.array([path] * len(groups), pa.string()), "starts": pa.array([g[0] for g in groups], pa.list_(pa.int64())),
                                   "lengths": pa.array([g[1] for g in groups], pa.list_(pa.int64()))})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, starts, lengths in (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns])):
            with open_file(path) as stream:
                data = read_range(stream, starts[0], starts[-1] + lengths[-1] - starts[0])
            rows = [parse_record(_unpacked(data[at - starts[0]:at - starts[0] + n])) for at, n in zip(starts, lengths)]
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    kinds = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    files = max(1, packages.count())
    found = packages.select("path").repartition(files).mapInArrow(ranges, "path string, starts array<long>, lengths array<long>").checkpoint()
    return found.repartition(max(1, found.count())).mapInArrow(
        records, "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary")
