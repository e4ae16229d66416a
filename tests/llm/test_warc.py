"""WARC archives: linked copies by a plain rule, exact round trips, and reading single records."""

import hashlib
import io
import os
from collections import defaultdict
from urllib.parse import unquote

import pytest
import zstandard

from churnlab.llm import queries, warc


def by_rule(pages, least=1000):
    """(page_id, size, digest, type, refers_to) of each page with an id."""
    held = defaultdict(list)
    for page_id, html in pages:
        held[(html or "").encode()].append(page_id)
    out = []
    for payload, ids in held.items():
        for i in ids:
            first = len(payload) < least or i == max(ids)
            out.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "response" if first else "revisit", None if first else max(ids)))
    return sorted(out)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_pages(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    got = queries.archived_pages(spark, folder)
    assert got.columns[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(tuple(r)[:5] for r in got.collect()) == by_rule(pages)


PAGES = [(i, f"http://a.example/{i}", "same " * 300) for i in range(50)]
PAGES += [(100 + i, "http://b.example/\r\nX: y", f"page {i}\r\n\r\nWARC/1.1 " * 90) for i in range(40)]
PAGES += [(200, None, None), (201, "http://ü.example/", ""), (202, "u", "short"), (203, "u", "short"), (204, "u", "é" * 100_000)]
PAGES += [(i + 300, "v", f"twice {i // 2} " * 200) for i in range(10)]


def test_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    path = str(tmp_path / "archives")
    warc.write_archives(df, path, frame=5000, archive=300)
    rows = warc.read_archives(spark, path).collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows) == by_rule([(i, h) for i, _, h in PAGES])
    urls = {i: u or "about:blank" for i, u, _ in PAGES}
    html = {i: (h or "").encode() for i, _, h in PAGES}
    payload = {r.page_id: r.payload for r in rows}
    for r in rows:
        assert unquote(r.url) == urls[r.page_id]
        assert payload[r.refers_to or r.page_id] == html[r.page_id]

    files = [os.path.join(path, f) for f in os.listdir(path) if f.startswith("part")]
    assert len(files) > 3
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(open(f, "rb"), read_across_frames=True).read() for f in files)
    at = seen = 0
    while at < len(plain):
        seen, at = seen + 1, warc.parsed(plain, at)[1]
    assert seen == len(PAGES)

    wanted = spark.createDataFrame([(7,), (204,), (204,), (139,), (999,)], "page_id long")
    found = warc.find_records(spark, path, wanted).collect()
    assert sorted(found) == sorted(r for r in rows if r.page_id in (7, 139, 204))


def test_odd_rows(spark, tmp_path):
    long = "text " * 300
    rows = [(1, "u", long), (2, "u", long), (2, "u", long), (None, "u", long), (None, None, None), (None, "w", "own " * 300), (None, "w", "own " * 300)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "odd"))
    got = [(r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, str(tmp_path / "odd")).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, "revisit", 2), (2, "response", None), (2, "response", None), (None, "revisit", 2)] + [(None, "response", None)] * 3, key=str
    )
    warc.write_archives(df.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_seek_table():
    archive = warc.Archive()
    for i in range(3):
        archive.add(i, b"record %d" % i)
        archive._end_frame()
    whole = archive.content() + warc.SEEK_END
    assert [zstandard.decompress(whole[a:b]) for a, b in warc.frames(whole)[:-1]] == [b"record 0", b"record 1", b"record 2"]
    assert warc.places(whole).tolist() == [(0, 0, 0), (1, 1, 0), (2, 2, 0)]
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(whole), read_across_frames=True).read() == b"record 0record 1record 2"
