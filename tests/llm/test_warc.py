import base64
import gzip
import hashlib

import pyarrow as pa
import pytest

from starmart.llm.store import shared_folder
from starmart.llm.warc import make_record, parse_record, read_archives, records_in_range, write_archives

# Pages made up for the test: null, empty, repeated and long ones, and text that looks like a record.
HTML = [None, "", "<p>é</p>", "<p>é</p>", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "x" * 3_000_000, "<b>a</b>", "<p>é</p>",
        *(f"<i>{i * i}</i>" * 40 for i in range(300))]


@pytest.mark.parametrize("split", [97, 5_000, 32_000_000])
@pytest.mark.parametrize("least", [0, 5])
def test_round_trip_at_any_split(spark, split, least):
    ids = [i * 3 - 10 for i in range(len(HTML))]
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://a/\r\n{i}", h, 1) for i, h in zip(ids, HTML)],
                                  "page_id long, url string, html string, payload int")
    folder = shared_folder(spark, "test-warc")
    rows = read_archives(write_archives(pages.repartition(3), folder, least), folder, split).collect()
    assert sorted(r.page_id for r in rows) == ids
    first = {}
    for i, h in zip(ids, HTML):
        first.setdefault(h or "", i)
    for r in rows:
        html = (HTML[(r.page_id + 10) // 3] or "")
        body = html.encode()
        refers = first[html] if len(body) >= least and first[html] != r.page_id else None
        assert (r.payload_bytes, r.refers_to, r.record_type) == (len(body), refers, "response" if refers is None else "revisit")
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.payload == (body if refers is None else None)


@pytest.mark.parametrize("split", [50, 700, 1_000_000])
def test_records_after_a_damaged_member_are_read(caplog, split):
    # Archive made up for the test: a damaged record, a member that is no record and loose bytes among good ones.
    good = [make_record(i, None, b"page %d" % i * 20, None, "2024-01-01T00:00:00Z") for i in range(6)]
    damaged = good[0][:60] + b"\xff" * 40 + good[0][100:]
    archive = b"".join([good[0], damaged, good[1], good[2], gzip.compress(b"something else"), good[3], b"loose", good[4], good[5], damaged])
    data = pa.BufferReader(archive)
    found = [parse_record(r)["page_id"] for at in range(0, len(archive), split) for r in records_in_range(data, at, at + split)]
    assert found == list(range(6))
    assert split < len(archive) or caplog.text.count("no WARC record in bytes") == 4


def test_empty_table(spark):
    folder = shared_folder(spark, "test-warc")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, folder), folder).collect() == []
