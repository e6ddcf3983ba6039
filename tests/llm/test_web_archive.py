import hashlib

import pytest
from pyspark.sql import functions as F

from solarmeld.llm import web_archive
from solarmeld.llm.web_archive import archive_folder, capture_key, decode_record, encode_record, look_up, read_records, write_archive

PAGES = ([(i, f"http://www.example{i % 5}.org/p/{i}?q=é\n", f"<p>página {i % 40}</p>" * 9) for i in range(200)]
         + [(300, None, None), (301, "no address", ""), (302, "http://a.b/", "short"), (303, "http://a.b/", "short"),
            (None, "http://a.b/", "no id" * 50), (305, "http://a.b/", "x" * 500_000), (306, "http://a.b/\r\n\r\n", "a\r\n\r\nb" * 20)])


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string")


def test_round_trip(spark, pages, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 7)
    archive = write_archive(pages, archive_folder(spark))
    keys = pages.select(capture_key(F.col("url"), F.col("page_id")).alias("capture"))
    found = {r.id: r for r in read_records(archive, look_up(archive, keys)).collect()}
    assert len(found) == len(PAGES)
    first = {}
    for page, _, html in sorted(PAGES, key=lambda p: (p[0] is None, p[0])):
        first.setdefault(html or "", page)
    for page, _, html in PAGES:
        record, payload = found[page], (html or "").encode()
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        copied = len(payload) >= 100 and first[html] != page
        assert (record.record_type, record.refers_to) == (("revisit", first[html]) if copied else ("response", None))
        assert record.payload == (None if copied else html or "")


def test_only_wanted_captures_are_found(spark, pages):
    archive = write_archive(pages, archive_folder(spark))
    wanted = spark.createDataFrame([("org,example3,www)/p/3?q=é\n 3",), ("org,example3,www)/p/3",), ("zzz",), ("",)], "capture string")
    assert [r.id for r in read_records(archive, look_up(archive, wanted)).collect()] == [3]


def test_empty_table(spark, pages):
    archive = write_archive(pages.limit(0), archive_folder(spark))
    keys = pages.select(capture_key(F.col("url"), F.col("page_id")).alias("capture"))
    assert read_records(archive, look_up(archive, keys)).count() == 0


def test_encoded_urls_stay_as_they_are():
    for url, written in (("http://a.example/x%20y?q=1&r#f", "http://a.example/x%20y?q=1&r#f"), ("http://a.example/é z", "http://a.example/%C3%A9%20z")):
        assert decode_record(encode_record(1, url, b"text", "", None))["url"] == written
