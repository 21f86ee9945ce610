"""Page and vector operators against plain Python on small built rows."""

from __future__ import annotations

import numpy as np

from partnerlens.llm.embedding_duplicates import embedding_duplicates
from partnerlens.llm.main_text import extract_main_text, main_text
from partnerlens.llm.nearest_vectors import nearest_vectors
from partnerlens.llm.url_rules import judge_urls
from pyspark.sql import functions as F

VECTORS = "vec_id long, embedding array<float>, label int, copies string"


def _vectors(spark, extra=()):
    random = np.random.default_rng(1)
    points = random.normal(size=(400, 16))
    for n in range(100, 160):
        points[n] = points[n % 7] + random.normal(size=16) * 0.12
    points[200:220] = points[200]
    rows = [(n, point.astype(np.float32).tolist(), n % 2 if n < 200 else 0, "other") for n, point in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(1000 + n, x, 0, "other") for n, x in enumerate(odd)] + [(1010, rows[0][1], None, "other")]
    return spark.createDataFrame(rows, VECTORS), rows


def test_duplicate_vectors_equal_brute_force(spark):
    vectors, rows = _vectors(spark)
    points = np.array([x[1] for x in rows[:400]], dtype=float)
    points /= np.linalg.norm(points, axis=1)[:, None]
    labels = np.array([x[2] for x in rows[:400]])
    linked = (points @ points.T >= 0.93) & (labels[:, None] == labels)
    least = np.arange(400)
    for _ in range(400):
        least = np.array([least[row].min() for row in linked])
    for row in embedding_duplicates(vectors).collect():
        wanted = (linked[row.vec_id].sum() - 1, least[row.vec_id]) if row.vec_id < 400 else (0, row.vec_id)
        assert (row.n_links, row.component_id, row.kept) == (*wanted, wanted[1] == row.vec_id)
    assert embedding_duplicates(vectors.where("false")).count() == 0


def test_nearest_vectors_reach_the_wanted_recall(spark):
    vectors, rows = _vectors(spark)
    points = np.array([x[1] for x in rows[:400]] + [rows[-1][1]], dtype=float)
    ids = np.array([*range(400), 1010])
    found = nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 10).collect()
    hits = 0
    queries = range(0, 400, 20)
    for query in queries:
        mine = sorted((x for x in found if x.query_id == query), key=lambda x: x.rank)
        scores = points @ points[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        hits += len({x.vec_id for x in mine} & set(ids[order].tolist()))
        assert [x.rank for x in mine] == list(range(1, 11))
        assert mine == sorted(mine, key=lambda x: (-x.score, x.vec_id))
    assert hits >= 0.9 * 10 * len(queries)
    assert nearest_vectors(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("net/", "block"), ("a.net/en/", "allow"), ("b.com/x", "block"), (None, "block")], "rule string, verdict string")
    cases = {
        "http://A.net/en/1?q": ("a.net", "/en/1", "a.net/en/", "allow"),
        "http://www.a.net/de/": ("www.a.net", "/de/", "net/", "block"),
        "http://xa.net/en/": ("xa.net", "/en/", "net/", "block"),
        "http://b.com/x#y": ("b.com", "/x", "b.com/x", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(n, url, "other") for n, url in enumerate([*cases, None])], "page_id long, url string, rule string")
    found = sorted(judge_urls(pages, rules).collect(), key=lambda x: x.page_id)
    assert [tuple(x)[1:] for x in found] == [*cases.values(), cases[None]]
    assert judge_urls(pages.where("false"), rules).count() == 0


def test_article_without_the_page_around_it(spark):
    around = "<nav><a href=/>Home</a></nav>{}<div class='comments'><p>A reader writes a rather long comment about all of this.</p></div><footer>&copy;</footer>"
    article = "<div id=main><h1>Title &amp; more</h1><p>First  <b>bold</b>ness<br>line, with text.<p>Second &lt;p&gt; has more words in it.</div>"
    pages = [around.format(article), None, "", "just text", "<p>open <script>var a = '</p>'", around.format("")]
    table = spark.createDataFrame([(n, "u", page, "other") for n, page in enumerate(pages)], "page_id long, url string, html string, text string")
    found = [(x.text, x.n_chars) for x in sorted(extract_main_text(table).collect())]
    wanted = ["Title & more\n\nFirst boldness line, with text.\n\nSecond <p> has more words in it.", "", "", "just text", "open", ""]
    assert found == [(text, len(text)) for text in wanted]


def test_short_sections_of_a_nested_article_are_kept():
    long, short = ["long words " * 27 + str(n) for n in range(10)], ["short words " * 12 + str(n) for n in range(3)]
    sections = "".join("<section>" + "".join(f"<p>{x}</p>" for x in part) + "</section>" for part in (long, short))
    links = "<ul>" + "<li><a href=/>Another page</a></li>" * 5 + "</ul>"
    for name in ("article", "main", "div"):
        page = f"<body><div><a href=/>Start</a></div><{name}><h1>Title</h1>Standing <i>alone</i>{sections}{links}</{name}><p>Imprint</p></body>"
        assert main_text(page).split("\n\n") == ["Title", "Standing alone", *long, *short]


def test_names_drop_only_what_is_not_the_article():
    article = "<h1>Title</h1><p>First paragraph of it.</p><h2 id=related>Related</h2><section id='social-impact'><p>Second paragraph of it.</p></section>"
    wanted = ["Title", "First paragraph of it.", "Related", "Second paragraph of it."]
    for name in ("content no-sidebar", "layout with-sidebar", "content sidebar"):
        assert main_text(f"<div class='{name}'>{article}</div>").split("\n\n") == wanted
        assert main_text(f"<form class='{name}'><div><article>{article}</article></div></form>").split("\n\n") == wanted
    comments = "<div id=comments><h3>Comments</h3>" + "<p class=comment-7>A reader writes more than the article has.</p>" * 9 + "</div>"
    around = "<div class='site_footer'><p>All about this site.</p></div><form><p>Write to us.</p></form>"
    assert main_text(f"<div>{article}{comments}{around}</div>").split("\n\n") == wanted


def test_quotes_and_length_of_tags_lose_no_text():
    article = "<p>First part.</p><p><a title=it's href=/x>Second</a> part, don't lose it.</p><p class=\"x\"\">Third part.</p><p title='a > b'>Fourth part.</p>"
    assert main_text(f"<article>{article}</article>").split("\n\n") == ["First part.", "Second part, don't lose it.", "Third part.", "Fourth part."]
    # Made-up broken markup of a megabyte each.
    for broken in ("<a " + "'\"" * 500_000, "<a " + "x='" * 330_000, "<a <script " * 90_000, "<a x=" * 200_000, "<!" * 500_000):
        assert main_text(f"<p>Text.</p>{broken}") == "Text."
        assert main_text(f"<p>Text.</p>{broken}><p>More.</p>").startswith("Text.")


def test_rules_equal_a_plain_search_for_pages_of_any_depth(spark):
    rules = {"net/": "block", "a.net/en/": "allow", "b.a.net/en/x/": "block", "c.org": "block", "c.org/y": "allow"}
    hosts = ["net", "a.net", "b.a.net", "z.b.a.net", "xa.net", "c.org", ".c.org", "corg", "." * 300 + "net", "A.NET"]
    paths = ["", "/", "/en", "/en/", "/en/x/", "/en/x/1", "/y", "/y/", "/en" * 1000, "//", "/en//x/"]
    urls = [f"http://{host}{path}{end}" for host in hosts for path in paths for end in ("", "?/en/", "#a")]
    urls.append("http://a.net/en" + "/x" * 500_000)
    found = judge_urls(spark.createDataFrame(enumerate(urls), "page_id long, url string"), spark.createDataFrame(rules.items(), "rule string, verdict string"))
    for row in found.collect():
        host, path = row.host, row.path
        assert urls[row.page_id].lower().startswith(f"http://{host}{path}")
        fits = []
        for rule in rules:
            own, slash, rest = rule.partition("/")
            if (host == own or host.endswith("." + own)) and ((slash + rest).endswith("/") and path.startswith(slash + rest) or path == slash + rest or not slash):
                fits.append(rule)
        best = max(fits, key=len, default=None)
        assert (row.rule, row.verdict) == (best, rules.get(best, "allow")), (host[:50], path[:50])
