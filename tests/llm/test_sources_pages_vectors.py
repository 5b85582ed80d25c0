"""Source comparison, page extraction and vector codes against plain versions of them."""

import hashlib
import html
import math
import os
import re
from collections import defaultdict

import duckdb
import pytest

from segmenta.llm import main_text, queries, source_terms, vector_codes
from segmenta.llm.source_terms_sql import SOURCE_DIVERGENCE_SQL

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_source_divergence_equals_its_statement(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{base}/documents.parquet'")
    expected = con.execute(SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, queries.audit_sources(spark, base).collect())) == sorted(expected)


def test_source_divergence_of_odd_rows(spark):
    # Made-up texts: null and empty ones, a source without terms, a language without a vocabulary, repeated rows.
    rows = [("en", "a", "The cat, the CAT; été1été"), ("en", "a", "the cat"), ("en", "b", "the the dog été"), ("en", "b", "the the dog été"),
            ("en", None, None), ("en", "c", "12 !?"), ("xx", "a", "one"), ("xx", "b", "two"), (None, "a", "the " * 5000), (None, "a", "")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, source string, text string, term string, n int")
    con = duckdb.connect()
    con.execute("CREATE TABLE documents(lang VARCHAR, source VARCHAR, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
    found = source_terms.divergence(docs)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())
    assert source_terms.divergence(docs.limit(0)).count() == 0


def test_articles_of_the_pages_table(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    rows = queries.extract_pages(spark, base).collect()
    assert len(rows) == spark.read.parquet(f"{base}/pages.parquet").count()
    for row in rows:
        article = re.search("<article>(.*?)</article>", pages[row.page_id] or "", re.S)
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        texts = [" ".join(html.unescape(re.sub("<[^>]+>", " ", b)).split()) for b in blocks]
        assert row.text == "\n".join(filter(None, texts)) and row.n_chars == len(row.text)


# Made-up pages, each with what its article says.
PAGES = {
    None: "", "": "", "<script>var a = '<p>x</p>'</script>": "", "plain &lt;text&gt;\n only": "plain <text> only",
    """<body class="home has-sidebar"><header><h1>Site</h1></header><form action=/s>Search <button>Go</button></form><main>
       <article class="post"><header class="entry-header"><h1>Title &amp; more</h1></header><div><p>One <a href=x>two</a>
       three.</p><ul><li>a<li>b</ul><p><b>bold<br>next<p>last</div><footer>Share this</footer></article>
       <section id="comments"><article><p>A reader's comment that is long enough to look like a text.</p></article></section></main>
       <aside><p>Side text that is long enough to look like the text of the page.</p></aside>""":
        "Title & more\nOne two three.\na\nb\nbold next\nlast",
    """<body><div><a href=/>Home</a> <a href=/a>About</a> <a href=/b>Contact</a></div><div><h1>Headline</h1>
       <div>A first paragraph with quite some words in it, to be sure.</div><div>Short.</div>
       <div>Another long paragraph with quite some words in it.</div></div>
       <div id="cookie-notice">We use cookies to improve your experience on this site.</div>
       <div class="userComments">Great text, I like it very much and so on.</div></body>""":
        "Headline\nA first paragraph with quite some words in it, to be sure.\nShort.\nAnother long paragraph with quite some words in it.",
    "<form><article><p>In a form</p></article><input></form>": "In a form",
    "<article>" + "<p>word word</p>" * 20000: "\n".join(["word word"] * 20000),
}


def test_articles_of_odd_pages(spark):
    rows = spark.createDataFrame([(h, "clash") for h in PAGES], "html string, text string")
    assert {r.html: r.found for r in rows.select("html", main_text.extract("html").alias("found")).collect()} == PAGES


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes by comparing every part with every entry."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [(i, [tuple(v[p * size:(p + 1) * size]) for p in range(parts)], label) for i, v, label in kept]
    books = [[v[p] for _, v, _ in cut[:entries]] for p in range(parts)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for _, v, _ in cut:
                members[assign(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(members[n]) for c in zip(*members[n])) if n in members else e for n, e in enumerate(book)]
    found = [(i, [assign(v[p], books[p]) for p in range(parts)], label) for i, v, label in cut]
    by_label = defaultdict(int)
    for _, best, label in found:
        by_label[label] += sum(d for d, _ in best)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, "".join(f"{n:02x}" for _, n in best), sum(d for d, _ in best), by_label[label], digest) for i, best, label in found]


def test_vector_codes_equal_a_plain_fit(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    assert sorted(map(tuple, queries.compress_vectors(spark, base).collect())) == sorted(plain_codes(map(tuple, rows)))


def test_vector_codes_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAVES_AT_ONCE", 3)
    # Made-up vectors: ties, repeated rows, missing and infinite components, null labels.
    rows = [(i, [((i * 7 + j * 3) % 5 - 2) / 4096 + (i % 3) for j in range(8)], [None, 1, 2][i % 3]) for i in range(40)]
    rows += [(5, rows[5][1], 1), (90, None, 1), (91, [None] * 8, 1), (92, [float("nan")] * 8, 1), (93, [float("inf")] * 8, None)]
    table = spark.createDataFrame([(*r, "clash", 1.0) for r in rows],
                                  "vec_id long, embedding array<double>, label int, code string, v double")
    coded, books = vector_codes.compress(table, parts=4, entries=6, rounds=3)
    digest = vector_codes.codebook_digest(books)
    assert sorted((*r, digest) for r in coded.select("id", "code", "error", "label_error").collect()) == sorted(plain_codes(rows, 4, 6, 3))
    few, books = vector_codes.compress(table.limit(2), parts=4)
    assert few.count() == 2 and books.shape == (4, 2, 2)
    none, books = vector_codes.compress(table.where("vec_id = 90"), parts=4)
    assert none.count() == 0 and books.size == 0
