"""Web archives, page texts and vector search, on invented pages and vectors."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from flagforge.llm.html_text import extract_text, main_text
from flagforge.llm.top_k import integer_vectors, top_k
from flagforge.llm.warc import read_records, write_archives


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}\n", ["same", "é" * 9000, None, "", f"own {i}"][i % 5], "x") for i in range(60)]
    rows += [(None, None, "same", "x"), rows[4]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    index = write_archives(pages, str(tmp_path / "warc"), min_revisit_bytes=1)
    got = read_records(index).collect()
    first = {}
    for i, _, html, _ in rows:
        if i is not None and html:
            first[html] = min(i, first.get(html, i))
    want = sorted((str(i), len((h or "").encode()), digest(h), None if i is None or not h or first[h] == i else first[h])
                  for i, _, h, _ in rows)
    key = lambda r: tuple(map(str, r))
    assert sorted(((str(r["key"]), r["payload_bytes"], r["payload_digest"], r["refers_to"]) for r in got), key=key) == \
        sorted(want, key=key)
    assert all((r["payload"] is None) == (r["record_type"] == "revisit") == (r["refers_to"] is not None) for r in got)
    some = read_records(index.filter("key IN (1, 9)")).collect()
    assert {(r["key"], bytes(r["payload"] or b"").decode()) for r in some} == {(1, "é" * 9000), (9, "own 9")}
    assert write_archives(pages.limit(0), str(tmp_path / "none")).count() == 0


PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body>
<nav><a href="/">Home of the site and all of it</a></nav><header>The site of all that is new</header>
<div class="cookie-notice">We use cookies on this site and you can say no to all of them if you want to.</div>
<article><header><h1>Salt &amp; trees</h1></header><p>The first of the two   paragraphs is about salt,
and <a href="x">it has a link</a> in the middle of it.<p>Short one.<br>Yes.</p><!-- <p>hidden</p> -->
<aside>Read more of this</aside></article>
<section id="comments"><p>I do not think that this is the best of what you have written for us so far.</p></section>
<form>Name of the user <input value="a>b"></form><footer>&copy; the site</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE) == ("Salt & trees\nThe first of the two paragraphs is about salt, and it has a link in the "
                               "middle of it.\nShort one. Yes.")
    assert main_text(None) == main_text("") == main_text("<p") == ""


def test_open_blocks_follow_their_neighbours_without_an_article():
    long = "It was the end of the day and all of them went to the house that is on the hill by the sea."
    assert main_text(f"<p>{long}</p><p>Dawn.</p><p>{long}</p><div><a href=x>Archive</a></div><p>Ads</p>") == \
        f"{long}\nDawn.\n{long}"


def test_extract_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, None)], "page_id int, html string, text string")
    rows = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert rows == {1: main_text(PAGE), 2: ""}


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(700, 12)) * rng.gamma(1, 1, size=(700, 1))
    x[100:140] = x[0]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(9001, None), (None, x[0].tolist()), (9002, [float("nan")] * 12), (9003, [None] * 12),
           (9004, [float("inf")] * 12), (9005, [])]
    vectors = integer_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>"))
    got = top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5).orderBy("query_id", "rank").collect()
    v, want = np.floor(256 * x).astype(int), []
    for q in range(0, 700, 50):
        scores = v @ v[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want += [(q, r + 1, i, scores[i]) for r, i in enumerate(order)]
    assert [tuple(r) for r in got] == want
    assert top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


ENGLISH = "It was the end of the day and all of them went to the house that is on the hill by the sea."
RUSSIAN = "Вечером они вернулись домой и долго говорили о том, что случилось за день в городе у моря, где они жили."


def test_no_article_text_is_lost():
    article = f"{ENGLISH}\nSee the report of the whole year.\n{ENGLISH}"
    body = f"<p>{ENGLISH}</p><p>See <a href=x>the report of the whole year</a>.</p><p>{ENGLISH}</p>"
    for page in (f'<article class="post tag-search">{body}</article>', f'<main class="social-history" id=related>{body}</main>',
                 f"<html><head><title>T</title><meta charset=utf-8><body><article>{body}", f"<article><button>{body}</article>",
                 f'<div class="social-history"><article>{body}</article></div>'):
        assert main_text(page) == article
    assert main_text(f"<html><head><title>T</title><p>{ENGLISH}") == ENGLISH


def test_pages_in_languages_without_known_stop_words():
    menu = "<ul><li><a href=x>Дом</a></li><li><a href=y>Море</a></li></ul>"
    assert main_text(f'<div>{menu}<h1>Вечер</h1><p>{RUSSIAN}</p><p>Да.</p><p>{RUSSIAN}</p><div class="site-footer">{RUSSIAN}</div></div>') == \
        f"Вечер\n{RUSSIAN}\nДа.\n{RUSSIAN}"


def test_long_and_repeated_pages(spark):
    long = "<article>" + f"<p>{ENGLISH}</p><script>1</script><select>" * 20_000
    pages = spark.createDataFrame([(1, long), (2, PAGE), (2, PAGE)], "page_id int, html string")
    got = sorted((r["page_id"], len(r["text"])) for r in extract_text(pages).collect())
    assert got == [(1, 20_000 * (len(ENGLISH) + 1) - 1), *[(2, len(main_text(PAGE)))] * 2]
    assert extract_text(pages.limit(0)).count() == 0
