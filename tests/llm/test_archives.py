import hashlib

import pytest

from ranklex.llm.archives import find_captures, make_record, read_archives, read_record, url_key, write_archives

LONG = "<p>" + "é" * 120


def written(spark, rows):
    return write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))


def test_round_trip(spark):
    rows = [
        (1, "http://b.example.com/x?y=1", LONG), (2, "https://a.example.com/", LONG), (3, "http://b.example.com/z", None),
        (4, None, "short"), (5, "http://b.example.com/é \r\nX: 1", "short"), (6, "http://c.example.org", LONG + "\r\n\r\n" + "z" * 100_000),
        (None, "http://n.example", LONG), (7, "", "\r\n"),
    ]
    got = {r.id: r for r in read_archives(*written(spark, rows)).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        r, payload = got["" if page is None else str(page)], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        copy = page in (2, None)
        assert (r.record_type, r.refers_to) == (("revisit", "1") if copy else ("response", None))
        assert r.payload == (None if copy else payload)


def test_repeated_rows_and_empty_table(spark):
    got = read_archives(*written(spark, [(1, "u", LONG), (1, "u", LONG), (2, "u", LONG)])).collect()
    assert sorted((r.id, r.record_type) for r in got) == [("1", "response"), ("1", "response"), ("2", "revisit")]
    assert read_archives(*written(spark, [])).count() == 0


def test_lookup_finds_all_captures_of_a_url(spark):
    rows = [(i, f"http://h{i % 40}.example.com/{i // 80}", f"page {i}") for i in range(2000)]
    folder, directory = written(spark, rows)
    assert directory.count() >= 10
    for url in ("http://h7.example.com/3", "https://H39.example.com/24", "http://h0.example.com/0"):
        wanted = {str(i) for i, u, _ in rows if url_key(u) == url_key(url)}
        assert {r["id"] for r in find_captures(folder, directory, url)} == wanted and wanted
    assert find_captures(folder, directory, "http://absent.example.com/") == []


def test_keys_put_the_top_domain_first():
    assert url_key("HTTP://www.Example.com:80/a?b") == "com,example,www:80)/a?b"
    assert url_key(None) == url_key("") == ""


def test_damaged_payloads_are_reported():
    payload = LONG.encode()
    digest = hashlib.sha256(payload).hexdigest()
    record = make_record("http://a.example", payload, len(payload), "1", None, digest, "2025-01-01T00:00:00Z")
    assert read_record(record)["payload"] == payload
    with pytest.raises(ValueError, match="damaged payload"):
        read_record(record.replace(b"<p>", b"<q>"))
    revisit = read_record(make_record("http://a.example", None, len(payload), "2", "1", digest, "2025-01-01T00:00:00Z"))
    assert (revisit["payload_bytes"], revisit["payload_digest"], revisit["refers_to"]) == (len(payload), digest, "1")
