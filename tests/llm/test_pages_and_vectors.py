"""Page, archive and vector operators on small tables built here; the pages are made up for the tests."""

import gzip
import time

import numpy as np
from pyspark.sql import functions as F

from tidyshop.llm import neighbours, warc, wrappers
from tidyshop.llm.common import shared_path

PAGE = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">We use cookies</div>
<main><header><h1>Title &amp; more</h1></header><p>One <b>two</b>
three<br>four<p>Five<ul><li>x<li>y</ul><div class=ad>buy</div><form>in<input></form>
<script>var t = "</p>";</script><section id="comments"><p>I agree</section><p>a < b</main><footer>f</footer>"""


def test_content_blocks():
    assert wrappers.main_text(PAGE, ()) == "Title & more\nOne two three four\nFive\nx\ny\na < b"
    assert wrappers.main_text("<div class='x", ()) is not None
    assert wrappers.main_text("<!-- <p>no", ()) == ""


def test_class_words_do_not_discard_the_content():
    side = "<div class=sidebar>Links</div>"
    assert wrappers.main_text(f"<div class='content has-sidebar'><p>A long story</p>{side}</div>", ()) == "A long story"
    assert wrappers.main_text(f"<main class=with-sidebar><p>Short</p></main>{side * 9}", ()) == "Short"
    assert wrappers.main_text(f"<div class=no-banner>{side}<article>Short</article></div><div id=comments><article>I agree", ()) == "Short"


def test_host_template_is_removed(spark):
    form = "<body><div>Welcome to us</div><div class=c><h2>T{0}</h2><p>text {0}</p><p>same</p></div></body>"
    rows = [(i, f"http://Host.example/{i}", form.format(i), 1) for i in range(6)]
    rows += [(6, None, form.format(6), 1), (None, "no url", None, 1), (8, "http://copies.example/1", "<p>all the same", 1)]
    rows += [(9 + i, "http://copies.example/2", "<p>all the same", 1) for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, constants int").repartition(4)
    texts = {r.page_id: r.text for r in wrappers.extract_text(pages).collect()}
    assert len(texts) == len(rows)
    assert texts[3] == "T3\ntext 3\nsame"
    assert texts[6] == "Welcome to us\nT6\ntext 6\nsame"
    assert texts[None] == ""
    assert texts[8] == texts[12] == "all the same"
    assert wrappers.extract_text(pages.limit(0)).count() == 0


def test_deep_and_broken_pages_take_linear_time(spark):
    pages = {
        "<div>" * 100_000 + "deep" + "</div>" * 100_000 + "after": "deep\nafter",
        "<div class=ad>a" * 70_000: "\n".join("a" * 35_000),
        "<p>text" + "<div " * 200_000: "text",
        "<a " + "b" * 1_000_000 + ">link": "link",
        "<i>" * 100_000 + "</b></p>" * 100_000 + "end": "end",
    }
    table = spark.createDataFrame([(i, "http://deep.example/", p) for i, p in enumerate(pages)], "page_id int, url string, html string")
    start = time.monotonic()
    found = {r.page_id: r.text for r in wrappers.extract_text(table).collect()}
    assert list(pages.values()) == [found[i] for i in range(len(pages))]
    assert time.monotonic() - start < 120


def test_classes_of_the_body_and_headings_of_articles(spark):
    form = "<body class='page-{0}'><div class=top>Welcome to our site</div><article><h1>Cake {0}</h1><h2>Ingredients</h2><p>{0} eggs</article>"
    plain = form.replace("article>", "section>")
    rows = [(i, "http://cakes.example/", form.format(i)) for i in range(5)] + [(9 + i, "http://plain.example/", plain.format(i)) for i in range(5)]
    texts = {r.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert texts[3] == "Cake 3\nIngredients\n3 eggs"
    assert "Welcome" not in texts[12]


def test_copies_of_a_page_are_no_template(spark):
    rows = [(i, "http://a.example/1", "<body><p>Welcome<div><h2>Told once</h2><blockquote>Only here</blockquote></div>") for i in range(4)]
    rows += [(4 + i, f"http://a.example/{i}", f"<body><p>Welcome<div><h2>Title {i}</h2></div>") for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3)
    texts = {r.page_id: r.text for r in wrappers.extract_text(pages).collect()}
    assert texts[0] == texts[3] == "Told once\nOnly here"
    assert texts[5] == "Title 1"


def test_tree_matching_aligns_optional_nodes():
    trees = [wrappers.page_tree(wrappers.page_blocks(p)) for p in ("<div><h2>a</h2><p>b</div>", "<div><h2>a</h2><ul><li>c</ul><p>d</div>")]
    assert wrappers.tree_match(*trees)[0] == 4
    merged = wrappers.merge(*trees).children[0]
    assert [(c.name, c.pages, c.text is None) for c in merged.children] == [("h2", 2, False), ("ul", 1, False), ("p", 2, True)]


def test_archives_round_trip(spark):
    rows = [(1, "http://a/1", "same"), (2, "http://a/2\r\nX: y", "same"), (3, None, None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\né" * 50)]
    rows += [(2, "http://a/2", "same"), (None, "u", "same"), (6, "u", "é" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    path = shared_path(spark)
    warc.write_archives(warc.resolve_revisits(pages), path)
    found = warc.read_archives(spark, path).toPandas()
    assert len(found) == len(rows)
    kinds = sorted((str(r.id), r.record_type, str(r.refers_to)) for r in found.itertuples())
    assert kinds == sorted(
        [("1", "response", "None"), ("2", "revisit", "1"), ("2", "revisit", "1"), ("3", "response", "None"), ("4", "revisit", "3")]
        + [("5", "response", "None"), ("6", "response", "None"), ("None", "response", "None")]
    )
    by_id = {r.id: r for r in found.itertuples()}
    assert by_id["5"].payload == rows[4][2]
    assert by_id["4"].payload_bytes == 0
    assert by_id["4"].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert by_id["2"].payload_bytes == 4
    for name in spark.read.format("binaryFile").load(path + "/*.gz").collect():
        assert gzip.decompress(name.content)[:8] in (b"WARC/1.1", b"")


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(600, 16)) * draw.uniform(0.5, 2, size=(600, 1))
    vectors[100:140] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, count=10).toPandas()
    assert found.groupby("query_id").size().eq(10).all()
    assert set(found.query_id) == set(range(0, 600, 20))
    scores = vectors @ vectors.T
    hits = []
    for query, part in found.sort_values("rank").groupby("query_id"):
        best = sorted((i for i in range(600) if i != query), key=lambda i: (-round(scores[query, i], 9), i))[:10]
        hits.append(len(set(best) & set(part.vec_id)) / 10)
        assert np.allclose(part.score, scores[query, part.vec_id])
    assert np.mean(hits) > 0.9
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_a_very_long_vector_does_not_hide_neighbours(spark):
    vectors = np.random.default_rng(6).normal(size=(3000, 16))
    vectors[7] *= 500
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0, count=10).toPandas()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = [len(set(np.argsort(-scores[query])[:10]) & set(part.vec_id)) / 10 for query, part in found.groupby("query_id")]
    assert len(hits) == 30
    assert np.mean(hits) > 0.9


def test_a_search_follows_a_long_path(spark):
    nodes = spark.range(13).selectExpr("id AS node", "array(id + 1.0D, 0.0D) AS vector", "id + 1.0D AS length")
    codes = neighbours.vector_codes(nodes)
    around = codes.selectExpr("node - 1 AS node", "array(node) AS ids", "array(code) AS codes")
    start = codes.where("node = 0").selectExpr("node", "code AS query")
    assert neighbours.search_graph(start, around, neighbours.SearchPlan()).first().pool[0].w == 12
