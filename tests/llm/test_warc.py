import base64
import hashlib
import tempfile

from corpact.llm.warc import read_archives, write_archives
from tests.llm.frames import by_id

SCHEMA = "page_id long, url string, html string, payload_digest string"


def archived(spark, rows, **options):
    folder = tempfile.mkdtemp() + "/archives"
    pages = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    write_archives(pages, folder, **options)
    return by_id(read_archives(spark, folder), "page_id")


def test_round_trip(spark):
    htmls = ["<p>é</p>", "a\r\n\r\nb\r\n", None, "", "<p>é</p>", "\r\n\r\n", "<p>é</p>", "x" * 300_000]
    rows = archived(spark, [(i, None if i == 4 else f"https://example.org/{i}\nq", h) for i, h in enumerate(htmls)])
    assert len(rows) == len(htmls)
    for i, html in enumerate(htmls):
        payload = (html or "").encode()
        last = max(j for j, h in enumerate(htmls) if (h or "") == (html or ""))
        row = rows[i]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if i == last else ("revisit", last))
        assert row.payload == (payload if i == last else b"")
        assert row.refers_to_url == (None if i == last else f"https://example.org/{last}%20q")


def test_short_payloads_stay_whole(spark):
    rows = archived(spark, [(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")], min_bytes=3)
    assert [rows[i].record_type for i in (1, 2, 3, 4)] == ["response", "response", "revisit", "response"]


def test_no_pages(spark):
    assert archived(spark, []) == {}
