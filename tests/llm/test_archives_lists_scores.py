"""Web archives, URL lists and n-gram scores on small invented rows."""

import io
import math
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
import zstandard

from boheom.llm import ngram_scores, storage, url_filters, warc
from tests.llm.texts import by_key, documents, frame

PAGES = "page_id bigint, url string, html string, refers_to string"


def test_archived_pages_come_back(spark):
    rows = [(1, "http://a.example/x y?q=é#f", "<p>é</p>", ""), (2, None, "<p>é</p>", ""), (3, "http://b.example/\r\nX: y", None, ""), (4, "", "", ""),
            (5, "u", "a\r\n\r\nWARC/1.1\r\nb", ""), (7, "u", "x" * 3_000_000, ""), (6, "u", "x" * 3_000_000, "")]
    found = by_key(warc.archive_and_read_back(spark.createDataFrame(rows, PAGES)), "record_id")
    refers = {1: None, 2: 1, 3: None, 4: 3, 5: None, 6: None, 7: 6}
    for key, _, html, _ in rows:
        row, payload = found[key], (html or "").encode()
        assert (row.refers_to, row.record_type) == (refers[key], "response" if refers[key] is None else "revisit")
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert row.payload == (payload if refers[key] is None else None)
    again = by_key(warc.archive_and_read_back(spark.createDataFrame(rows, PAGES), least_bytes=9), "record_id")
    assert {key for key, row in again.items() if row.record_type == "revisit"} == {2, 7}
    assert warc.archive_and_read_back(spark.createDataFrame([], PAGES)).collect() == []


def test_bundles_are_plain_zstandard_too():
    sink = io.BytesIO()
    writer = warc.BundleWriter(sink, frame_bytes=50)
    places = [writer.add(bytes([65 + i]) * 20) for i in range(7)]
    writer.close()
    data = sink.getvalue()
    assert [p for p in places] == [(i // 2, 20 * (i % 2)) for i in range(7)]
    frames = warc.frame_places(pa.BufferReader(data))
    assert len(frames) == 4
    at, size = frames[2]
    assert zstandard.ZstdDecompressor().decompress(data[at:at + size]) == b"E" * 20 + b"F" * 20
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert whole == b"".join(bytes([65 + i]) * 20 for i in range(7))


@pytest.mark.parametrize("broadcast_rows", [storage.BROADCAST_ROWS, 0])
def test_captures_are_judged_by_the_entries_of_their_day(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(storage, "BROADCAST_ROWS", broadcast_rows)
    day = lambda n: datetime(2024, 1, n)
    entries = [("spam", "bad.example", True, day(5)), ("spam", "bad.example", True, day(5)), ("spam", "bad.example", False, day(10)),
               ("spam", "bad.example", True, day(20)), ("adult", "ok.example/x/", True, day(1)), ("adult", "off.example", True, day(3)),
               ("adult", "off.example", False, day(3)), (None, "ok.example", True, day(1)), ("adult", None, True, day(1))]
    captures = [(1, "http://bad.example/", day(4)), (2, "https://WWW.Bad.example.:80/a?b", day(5)), (3, "//u:p@bad.example", day(10)),
                (4, "http://bad.example", day(21)), (5, "http://ok.example/x/y/z.html", day(2)), (6, "http://ok.example/xy", day(2)),
                (7, "http://notbad.example", day(6)), (8, "http://off.example", day(4)), (9, None, day(4)), (10, "http://bad.example", None), (11, "no address", day(6))]
    found = by_key(url_filters.judge_captures(spark.createDataFrame(captures, "page_id bigint, url string, fetched_at timestamp"),
                                              spark.createDataFrame(entries, "list string, rule string, listed boolean, changed_at timestamp")), "page_id")
    assert {key: row.lists for key, row in found.items() if row.blocked} == {2: ["spam"], 4: ["spam"], 5: ["adult"]}
    assert all(row.lists == [] for row in found.values() if not row.blocked) and len(found) == len(captures)


@pytest.mark.parametrize("share", [ngram_scores.FREQUENT_SHARE, 50, 1])
def test_scores_of_odd_documents(spark, monkeypatch, share):
    monkeypatch.setattr(ngram_scores, "FREQUENT_SHARE", share)  # with 1, no word is frequent
    words = {row[0]: (row[1] or "").encode().lower().split() for row in documents()}
    single = Counter(w for own in words.values() for w in own) + Counter({None: sum(bool(own) for own in words.values())})
    pairs = {key: Counter(zip([None, *own], own)) for key, own in words.items()}
    total = sum(pairs.values(), Counter())
    found = by_key(ngram_scores.score_documents(frame(spark)))
    for key, own in pairs.items():
        expected = sum(n * (math.log((total[p] - n) / single[p[0]]) if total[p] > n else math.log(0.4 * single[p[1]] / sum(single.values())))
                       for p, n in own.items())
        assert found[key].n_words == len(words[key])
        assert found[key].log_score == pytest.approx(expected, rel=1e-9, abs=1e-9)
        assert (found[key].mean_log_score is None) == (not words[key])
    assert ngram_scores.score_documents(frame(spark, [])).collect() == []
