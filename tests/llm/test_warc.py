"""Archive round trips, and archives damaged on purpose for the test."""

import hashlib
import random

import pytest

from clinmorph.llm.warc import archive_pages, read_archives, write_archives


def test_round_trip(spark, tmp_path):
    rnd = random.Random(6)
    long = ["<p>" + "".join(rnd.choice("abcé\r\n ") for _ in range(3000)) for _ in range(5)]
    pages = [(i, f"http://a.org/{i}", rnd.choice([*long, "small", None, ""])) for i in range(120)]
    pages += [(500, "http://bad\r\nX: 1", "\r\n\r\n"), (501, None, "z" * 5_000_000), (502, "http://é/", long[0]), (502, "http://é/", long[0]), (None, "u", "n")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    written = write_archives(frame, f"{tmp_path}/w", archive_bytes=20_000).collect()
    assert sum(r.records for r in written) == len(pages)
    largest = {}
    for i, _, html in pages:
        if i is not None and len((html or "").encode()) >= 1000:
            largest[html] = max(i, largest.get(html, i))
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    want = []
    for i, _, html in pages:
        data, first = (html or "").encode(), largest.get(html)
        revisit = first is not None and first != i
        want.append((name(i), "revisit" if revisit else "response", name(first) if revisit else None,
                     hashlib.sha1(data).hexdigest(), len(data), None if revisit else data))
    got = read_archives(spark, f"{tmp_path}/w").select("record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload")
    assert sorted(((*r[:5], r.payload and bytes(r.payload) or (b"" if r.payload is not None else None)) for r in got.collect()), key=str) == sorted(want, key=str)


def test_damaged_archives_stop_the_job(spark, tmp_path):
    frame = spark.createDataFrame([(i, "u", f"page {i} " * 50) for i in range(30)], "page_id long, url string, html string").coalesce(1)
    write_archives(frame, f"{tmp_path}/w").collect()
    whole = next((tmp_path / "w").glob("*.zst")).read_bytes()
    for name, data in (("cut", whole[:-20]), ("changed", whole[:-60] + bytes(5) + whole[-55:]), ("other", b"not an archive")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "x.warc.zst").write_bytes(data)
        with pytest.raises(Exception, match="DamagedArchive"):
            read_archives(spark, f"{tmp_path}/{name}").collect()


def test_pages_table(spark, sf0001):
    got = archive_pages(spark, sf0001)
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    want = pages.selectExpr("page_id", "cast(octet_length(coalesce(html, '')) as bigint)", "sha1(cast(coalesce(html, '') as binary))")
    found = got.select("page_id", "payload_bytes", "payload_digest")
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0


def test_only_listed_archives_are_read(spark, tmp_path):
    page = lambda i: spark.createDataFrame([(i, "u", "page", "x")], "page_id long, url string, html string, archive string")
    write_archives(page(1), f"{tmp_path}/w").collect()  # stands for an attempt that was lost
    listed = spark.createDataFrame(write_archives(page(2), f"{tmp_path}/w").collect(), "archive string, records long")
    assert [r.record_id for r in read_archives(spark, f"{tmp_path}/w", listed).collect()] == ["<urn:page:2>"]
    assert read_archives(spark, f"{tmp_path}/w").count() == 2


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_pages(spark, str(tmp_path)).collect() == []
