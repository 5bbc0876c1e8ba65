"""Page archives, main text, URL rules and vector searches, against plain versions of each."""

import base64
import gzip
import hashlib
import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoweave.llm import exact_search, main_text, onebit_search, shared, url_rules, warc


def test_archives_give_back_every_page(spark):
    long = "<p>made up for the test</p>" * 20
    rows = [(3, "http://a/3", long), (1, "http://a/ü 1", long), (2, None, "short"), (4, "http://a/4", "short"), (5, "x", None), (6, "x", "é" * 90), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, shared.new_folder(spark, "warc-test"))).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert [(r.record_type, r.refers_to) for r in (found[1], found[3], found[4])] == [("response", None), ("revisit", 1), ("response", None)]


def test_reader_notices_damage():
    payload = b"made up payload"
    good = warc.record_bytes(1, "http://a/", payload, hashlib.sha256(payload).hexdigest(), None)
    assert [r.payload for r in warc.read_records(io.BytesIO(good + good))] == [payload] * 2
    for bad in (good[:-9], gzip.compress(gzip.decompress(good).replace(b"made", b"mode")), gzip.compress(gzip.decompress(good)[:-1])):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(bad)))


def test_reader_takes_archives_of_other_writers():
    """Made up for the test: names in any case, a digest in base 32 or none, and a record that is no HTTP message."""
    payload = b"made up payload"
    http = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\nX-Long: one\r\n two\r\n\r\n" + payload

    def member(kind, block, *more):
        lines = [b"WARC/1.0", b"warc-type: response", b"WARC-RECORD-ID:<urn:uuid:1>", b"Content-Type: " + kind, b"content-length: %d" % len(block), *more]
        return gzip.compress(b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n")

    sha1 = b"WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(payload).digest())
    message = b"application/http; msgtype=response"
    found = list(warc.read_records(io.BytesIO(member(b"application/warc-fields", b"software: x") + member(message, http, sha1) + member(message, http))))
    assert [r.payload for r in found] == [b"software: x", payload, payload]
    assert found[1].http_headers == {"content-type": "text/html", "x-long": "one two"}
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(member(message, http + b"!", sha1))))


def test_archives_are_read_by_many_tasks(spark):
    pages = spark.range(64).selectExpr("id page_id", "'u' url", "repeat(id, 9) html").repartition(8)
    files = warc.write_archives(pages, shared.new_folder(spark, "warc-test"))
    assert files.count() > 1
    tasks = warc.read_archives(files).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > files.count() / 2


def test_main_text_of_pages():
    tree = main_text.train()
    page = (
        "<html><head><title>No</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class='cookie'>We use cookies</div>"
        "<article><h1>A &amp; B</h1><p>First\n  line<br>second <b>bold<p>Yes.<script>var x='</p>';</script></article>"
        "<div id=comments><p>I think this is wrong in every way that I can imagine</p></div><footer>&copy; us</footer>"
    )
    assert main_text.main_text(page, tree) == "A & B First line second bold Yes."
    assert main_text.main_text("", tree) == ""


#: Made up for the tests.
LONG = "The committee waited until all the papers were there and everyone had read them."


@pytest.mark.parametrize(("page", "text"), [
    (f"<nav><a>Home</a></nav><article><h1>Papers</h1><p>{LONG}</p><p>{LONG}</p></article>", f"Papers {LONG} {LONG}"),
    (f"<article><h2>Papers</h2><p>{LONG}</p><p>The end</p></article>", f"Papers {LONG} The end"),
    (f"<article><h1><a href='/1'>Papers</a></h1><p>{LONG}</p></article><footer>us</footer>", f"Papers {LONG}"),
    (f"<h1><a href='/1'>Papers</a></h1><p>{LONG}</p><p>They left.</p>", f"Papers {LONG} They left."),
    (f"<p>{LONG}</p>", LONG),
    (f"<article>{LONG}</article>", LONG),
    (f"<div>{LONG}</div><div>Terms and privacy</div>", LONG),
])
def test_main_text_reaches_the_end_of_the_page(page, text):
    assert main_text.main_text(page, main_text.train()) == text


@pytest.mark.parametrize("around", [
    "<body class='no-sidebar'><article>", "<body class='sidebar menu'><article>", "<div class='with-nav'><article>", "<article class='has-comments'>",
    "<html class='no-cookie'><main id='search'>", "<div class='content-with-sidebar'><p>",
])
def test_names_of_the_layout_leave_the_text_in(around):
    assert main_text.main_text(f"{around}{LONG}", main_text.train()) == LONG


@pytest.mark.parametrize("name", [
    "class='wide sidebar'", "class=site-footer", "id=cookieBanner", "id=comments_list", "role=navigation", "class=ad-2",
    "class=comment-thread", "class=user-comment", "class=comment-body", "class=ad-container", "class=newsletter-signup", "class=cookie-consent-wrapper",
])
def test_names_of_surroundings_leave_them_out(name):
    assert main_text.main_text(f"<p>{LONG}</p><div {name}><p>{LONG}</p></div>", main_text.train()) == LONG


def test_pages_of_any_kind_get_a_row(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, "<p"), (None, "u", "<div>" * 3000)], "page_id long, url string, html string")
    assert {(r.page_id, r.n_chars) for r in main_text.extract(pages).collect()} == {(1, 0), (2, 0), (None, 0)}


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([*url_rules.PAGE_RULES, ("b.net/x", "allow")], "rule string, verdict string")
    urls = {
        "http://Example.NET/en/1?q": ("example.net/en/", "allow"), "http://www.example.net/de/": ("net/", "block"), "http://a.net": (None, "allow"),
        "http://b.net/xyz": ("b.net/x", "allow"), "https://m.example.com/de/5": ("example.com/de/", "block"), "http://notexample.com/de/": (None, "allow"),
        "no address": (None, "allow"), None: (None, "allow"), "http://x.org/fr/#a": ("org/fr/", "allow"),
    }
    found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in [*urls, None]], "url string"), rules, keep=("url",)).collect()
    assert len(found) == len(urls) + 1 and {r.url: (r.rule, r.verdict) for r in found} == urls


@pytest.fixture
def vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 16)) + 2 * rng.normal(size=(6, 16))[rng.integers(0, 6, 600)]
    x[7] = x[11] = x[20]  # made up ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1100, []), (1200, [math.nan] * 16), (1300, [None] * 16), (1400, [0.0] * 16), (None, [1.0] * 16), (1500, [1.0, 2.0])]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_exact_search_equals_all_products(vectors):
    x, table = vectors
    whole = np.floor(256 * np.vstack([x, np.zeros(16)]))
    ids = np.array([*range(len(x)), 1400])
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in exact_search.nearest_exact(table, table.where("vec_id % 50 = 0"), 5).collect()}
    for q in (*range(0, 600, 50), 1400):
        scores = whole @ whole[list(ids).index(q)]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        assert [found[q, k + 1] for k in range(5)] == [(ids[i], int(scores[i])) for i in best]
    assert not any(q in (1000, 1100, 1200, 1300) for q, _ in found)


def test_code_search_finds_nearly_all_neighbours(vectors):
    x, table = vectors
    found = onebit_search.nearest_by_codes(table, table.where("vec_id % 20 = 0"), 20).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        mine = {r.vec_id: r.score for r in found if r.query_id == q}
        assert all(math.isclose(s, scores[i]) for i, s in mine.items())
        hits += len(mine.keys() & set(best))
    assert hits >= 0.95 * 600
