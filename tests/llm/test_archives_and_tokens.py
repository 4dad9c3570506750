"""Archives of pages with missing or repeated ids, and access tokens in texts."""

from __future__ import annotations

import base64
import hashlib

from tickmetrics.llm.personal_data import find_personal_data, redact
from tickmetrics.llm.warc import read_records, write_pages


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_no_page_is_lost_to_missing_or_repeated_ids(spark, scratch):
    alone, copied = "<p>only here</p>" * 3, "<p>twice</p>"
    pages = [(1, copied), (None, copied), (None, None), (2, alone), (2, copied), (3, copied), (4, ""), (3, copied)]
    table = spark.createDataFrame([(i, None, h, "x") for i, h in pages], "page_id long, url string, html string, digest string")
    write_pages(table.coalesce(1), f"{scratch}/warc")
    found = read_records(spark, f"{scratch}/warc").collect()
    assert sorted(r.payload_digest for r in found) == sorted(digest(h) for _, h in pages)
    got = sorted((r.record_id, r.record_type, r.payload_digest, r.refers_to or "") for r in found)
    page = "<urn:page:{}>".format
    want = [(page(1), "revisit", copied, page(3)), (page(2), "revisit", copied, page(3)), (page(2), "response", alone, ""),
            (page(3), "response", copied, ""), (page(3), "response", copied, ""), (page(4), "response", "", ""),
            (page("unknown"), "response", copied, ""), (page("unknown"), "response", "", "")]
    assert got == sorted((i, t, digest(h), r) for i, t, h, r in want)


def test_empty_page_tables_give_no_records(spark, scratch):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    write_pages(table, f"{scratch}/warc")
    assert read_records(spark, f"{scratch}/warc").collect() == []


def test_access_tokens_need_a_word_that_says_so(spark):
    # All tokens are made up for the test.
    token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
    texts = [
        (f'set token = "{token}" now', f'set token = "<access_token>" now'), (f"API_KEY={token.upper()}!", "API_KEY=<access_token>!"),
        (f"commit {token} fixed it", None), ("the token " + "abcdefghij" * 4, None), ("key " + "0123456789" * 4, None),
        ("secret: sk-test_" + token[:20], "secret: <access_token>"), ("Bearer " + token[:19], None), (None, None),
    ]
    rows = redact(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id int, text string")).orderBy("doc_id")
    assert [r.text for r in rows.collect()] == [clean or text for text, clean in texts]
    kinds = find_personal_data(spark.createDataFrame([(texts[0][0],)], "text string")).first().spans
    assert [(s.kind, texts[0][0][s.start : s.end]) for s in kinds] == [("access_token", token)]
