"""Round trip of pages through WARC files, also of pages that hold records."""

from __future__ import annotations

import gzip
from hashlib import sha256
from pathlib import Path

from tillflow.llm.warc import BLANK, MAGIC, page_records, read_records, write_pages


def test_pages_come_back_whole(spark, tmp_path):
    # Made-up pages; some hold the text of complete WARC records.
    inner = f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5{BLANK}hello{BLANK}"
    bodies = [None, "", "short", "short", "é日😀" * 30, "é日😀" * 30, "é日😀" * 30, MAGIC, MAGIC * 3 + "x", "a" * 200 + inner + inner,
              inner, "WARC/WARC/1.0\r\n", "ends with\r\n\r\n", "\r\n\r\n", "z" * 100_000 + inner + "z" * 100_000, "b" * 99, "b" * 99, "c" * 100, "c" * 100]
    rows = [(200 - i, f"http://a.org/{i}\r\nContent-Length: 1" if i % 2 else None, body, "x") for i, body in enumerate(bodies)]
    rows += [(i + 1000, "http://b.org/", f"page {i} " * (i % 50)) + ("y",) for i in range(300)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, payload string").repartition(3)
    path = str(tmp_path / "warc")
    write_pages(df, path, pages_per_file=70)
    records = read_records(spark, path)
    first = {}
    for page, _, html, _ in rows:
        body = (html or "").encode()
        if len(body) >= 100:
            first[body] = min(page, first.get(body, page))
    want = {}
    for page, _, html, _ in rows:
        body = (html or "").encode()
        refers = first.get(body, page)
        want[page] = (len(body), sha256(body).hexdigest(), "response" if refers == page else "revisit", None if refers == page else refers)
    got = {r.page_id: tuple(r)[1:] for r in page_records(records).collect()}
    assert got == want and records.count() == len(rows)
    # Offsets and files are those of the archive itself.
    files = {p.as_uri(): gzip.decompress(p.read_bytes()) for p in Path(path).glob("*.gz")}
    for r in records.collect():
        text = files[r.file.replace("file:/", "file:///").replace("file://///", "file:///")]
        assert text[r.offset:].startswith(MAGIC.encode() + r.head.encode()) and bytes(r.payload) in text


def test_no_pages(spark, tmp_path):
    df = spark.createDataFrame([], "page_id bigint, url string, html string")
    write_pages(df, str(tmp_path / "warc"))
    assert page_records(read_records(spark, str(tmp_path / "warc"))).count() == 0
