import gzip
import hashlib
import os
import random
from collections import Counter

from revsieve.llm.warc import archived_pages, read_archives, salvage, write_archives


def expected(rows):
    out, groups = Counter(), {}
    for page, html in rows:
        data = (html or "").encode()
        if len(data) >= 1000 and page is not None:
            groups[data] = max(groups.get(data, page), page)
    for page, html in rows:
        data = (html or "").encode()
        again = page is not None and len(data) >= 1000 and page < groups[data]
        kind, to = ("revisit", groups[data]) if again else ("response", None)
        out[page, len(data), hashlib.sha1(data).hexdigest(), kind, to] += 1
    return out


def test_round_trip(spark, data_root, tmp_path):
    for folder in ("sf0.01", "odd"):
        pages = spark.read.parquet(os.path.join(data_root, folder, "pages.parquet"))
        long = "é\r\n\r\nWARC/1.1\r\n" * 200
        extra = [(10**6 + i, "u v", t) for i, t in enumerate([long, long, long, "", "", None, "x" * 999, "x" * 999])]
        pages = pages.union(spark.createDataFrame([*extra, extra[2], (None, None, "no key")], pages.schema))
        write_archives(pages, str(tmp_path / folder))
        got = archived_pages(spark, str(tmp_path / folder))
        assert Counter(tuple(r) for r in got.collect()) == expected([(r.page_id, r.html) for r in pages.collect()])
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert archived_pages(spark, str(tmp_path / "none")).count() == 0


def record(n):
    body = f"body {n} ".encode() * 50
    digest = hashlib.sha1(body).hexdigest()
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <r{n}>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    return head.encode() + f"Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def test_salvage_skips_only_damaged_records(spark, tmp_path):
    # The archives below are damaged on purpose.
    for pack in (bytes, gzip.compress):
        parts = [pack(record(n)) for n in range(6)]
        starts = [sum(map(len, parts[:n])) for n in range(7)]
        damaged = bytearray(b"".join(parts))
        middle = starts[2] + len(parts[2]) // 2
        damaged[middle : middle + 4] = b"\x00\xff\x00\xff"
        data = bytes(damaged[: starts[5] + 30])
        rows = list(salvage(data))
        assert [r[3]["warc-record-id"] for r in rows if not r[2]] == ["<r0>", "<r1>", "<r3>", "<r4>"]
        assert [(r[0], r[1]) for r in rows if r[2]] == [(starts[2], starts[3]), (starts[5], len(data))]
    (tmp_path / "a.warc").write_bytes(data)
    (tmp_path / "empty.warc").write_bytes(b"")
    table = read_archives(spark, str(tmp_path))
    assert table.filter("problem is null").count() == 4 and table.filter("problem is not null").count() == 2


def test_any_damage_leaves_later_records(words):
    r = random.Random(2)
    whole = b"".join(map(record, range(5)))
    for _ in range(200):
        a = r.randrange(len(whole))
        data = whole[:a] + whole[a + r.randrange(1, 300) :]
        rows = list(salvage(data))
        assert all(r[4] in whole for r in rows) and sum(1 for r in rows if not r[2]) >= 3
        assert sum(r[1] - r[0] for r in rows) == len(data)


def test_damage_in_a_written_archive_costs_one_record(spark, tmp_path):
    r = random.Random(5)
    # Made-up pages; the archive is damaged on purpose. One page is so large that its size fills all bytes of its field.
    pages = [(n, f"u{n}", "".join(r.choices("abcdefgh ", k=3000))) for n in range(30)] + [(30, "u30", "x" * (17 << 20))]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "a"))
    (file,) = (tmp_path / "a").glob("part-*")
    data = bytearray(file.read_bytes())
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 31
    data[len(data) // 2 : len(data) // 2 + 4] = b"\x00\xff\x00\xff"
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "a.warc").write_bytes(data)
    table = read_archives(spark, str(tmp_path / "damaged"), payloads=False)
    assert table.filter("problem is null").select("record_id").distinct().count() == 30
    assert table.filter("problem is not null").count() == 1
