import gzip
import hashlib
import io
import json
import zipfile

from dexlens.llm.archives import DATA, members, read_archives, write_archives
from dexlens.llm.files import new_file
from dexlens.session import scratch_path


class Stream(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_directories(monkeypatch):
    def made(**how):
        out = Stream()
        with zipfile.ZipFile(out, "w") as package:
            package.writestr("packed", b"x" * 500, zipfile.ZIP_DEFLATED)
            with package.open(DATA, "w", **how) as data:
                data.write(b"stored bytes")
            package.comment = b"a comment"
        return out

    def found(out):
        at = members(out)
        assert set(at) == {DATA}
        return out.getvalue()[at[DATA][0]:sum(at[DATA])]

    assert found(made()) == found(made(force_zip64=True)) == b"stored bytes"
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)  # all sizes and places take their 64-bit form
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    assert found(made(force_zip64=True)) == b"stored bytes"


def test_pages_round_trip(spark):
    big, other = "<p>é</p>" * 200, "x" * 1000
    pages = {1: big, 5: big, 3: big, 2: "small", 4: "small", 6: None, 7: "", 8: other, 9: "x" * 999, 10: "x" * 999, None: other}
    table = spark.createDataFrame([(i, f"http://example.org/a b\n{i}", h, "z") for i, h in pages.items()], "page_id long, url string, html string, refers_to string")
    got = {r.page_id: r for r in read_archives(write_archives(table, scratch_path(spark, "web"), package_bytes=400), range_bytes=300).collect()}
    assert set(got) == set(pages)
    for i, html in pages.items():
        body = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert got[i].payload is None or bytes(got[i].payload) == body
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 5, 3: 5, None: 8}
    assert read_archives(write_archives(table.where("false"), scratch_path(spark, "web"))).collect() == []


def test_package_of_another_writer(spark):
    def record(kind, url, body, *more):
        block = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n" + body
        head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:0>", f"warc-target-uri:{url}", *more, "Content-Type: application/http", f"Content-Length: {len(block)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    # Made-up records: requests stand between responses, one archive is plain, and no index is in the order of its archive.
    digest = hashlib.sha1(b"two").hexdigest()
    archives = {
        "a-00.warc.gz": [gzip.compress(r) for r in (record("response", "http://one", b"one"), record("request", "http://one", b""), record("response", "http://two", b"two", f"WARC-Payload-Digest: sha1:{digest}"))],
        "b.warc": [record("request", "http://three", b""), record("response", "http://three", b"three", "WARC-Payload-Digest: sha256:00"), record("revisit", "http://four", b"", f"WARC-Payload-Digest: sha1:{digest}")],
    }
    lines = []
    for name, parts in archives.items():
        for i, part in enumerate(parts):
            entry = {"url": "http://{}", "filename": name, "offset": str(sum(map(len, parts[:i]))), "length": str(len(part))}
            lines += [f"org,example)/ 20250101000000 {json.dumps(entry)}"] if b"request" not in (gzip.decompress(part) if name.endswith("gz") else part) else []
    path, stream = new_file(scratch_path(spark, "foreign"), ".wacz")
    with stream, zipfile.ZipFile(stream, "w") as package:
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        for name, parts in archives.items():
            package.writestr(f"archive/{name}", b"".join(parts))
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(reversed(lines)).encode()))
        package.writestr("indexes/index.idx", '!meta 0 {"format": "cdxj-gzip-1.0"}\norg 0 {"offset": 0, "length": 9, "filename": "index.cdx.gz"}')
    rows = read_archives(spark.createDataFrame([(path,)], "path string"), range_bytes=300).collect()
    assert {(r.url, r.record_type, r.payload and bytes(r.payload), r.payload_bytes, r.payload_digest) for r in rows} == {
        *((f"http://{w}", "response", w.encode(), len(w), hashlib.sha1(w.encode()).hexdigest()) for w in ("one", "two", "three")),
        ("http://four", "revisit", None, None, digest)}
    assert len(rows) == 4 and all(r.page_id is None for r in rows)
