"""Page and vector operators on small tables, against plain code."""

import numpy as np

from crankset.llm import metric_search, page_text, url_filters


def test_rules_and_reputation(spark):
    bad = [(i, f"http://a.bad.org/{i}", 1) for i in range(60)] + [(100 + i, f"http://b.good.org/{i}", 0) for i in range(60)]
    odd = [(200, None), (201, "no scheme"), (202, "HTTP://X.Example.NET/en/?q#f"), (203, "x://net"), (204, "x://net/"), (205, "http://new.bad.org/fr/x"), (206, "http://a.bad.org/other"), (206, "http://a.bad.org/other")]
    pages = spark.createDataFrame([(i, u) for i, u, _ in bad] + odd, "page_id bigint, url string")
    outcomes = spark.createDataFrame([(i, b) for i, _, b in bad], "page_id bigint, bad int")
    found = url_filters.judge_urls(pages, outcomes)
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert found.count() == len(bad) + len(odd)
    assert rows[200] == rows[201] == ("", "", None, "allow")
    assert rows[202] == ("x.example.net", "/en/", "example.net/en/", "allow")
    assert rows[203] == ("net", "", None, "allow") and rows[204] == ("net", "/", "net/", "block")
    assert rows[205][2:] == ("org/fr/", "allow")
    assert rows[206][3] == "block" and rows[100][3] == "allow"
    assert url_filters.judge_urls(pages.where("false"), outcomes).count() == 0


def test_main_text_of_a_host(spark):
    page = "<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='top ad'>buy</div>{}<footer>&copy; x</footer></body></html>"
    rows = [
        (1, "http://h/1", page.format("<article><h1>Head</h1><p>One &amp; <b>t</b>wo<br>three<p>four\n five</article>")),
        (2, "http://h/2", page.format("<article><h1>B</h1><p>x &lt;p&gt;</p><aside>note</aside><section class=comments><p>me too</p></section></article>")),
        (3, "http://h/3", None), (4, None, ""), (5, "http://i/", "plain text"), (6, "http://h/6", "<script>var t='</p>'"), (7, "http://j", page.format("<div><p>no article</p></div>")),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.main_text for r in page_text.with_main_text(pages).collect()}
    assert found == {1: "Head One & two three four five", 2: "B x <p>", 3: "", 4: "", 5: "plain text", 6: "", 7: "no article"}
    assert page_text.with_main_text(pages.where("false")).count() == 0


def test_texts_that_stay_the_same_are_no_article(spark):
    # Made-up pages: menu and notice stand in plain elements, and nothing marks the article.
    page = "<body><div><ul><li>Home<li>About</ul></div><div>All prices in euro</div><div><h1>{}</h1><p>{}</p>{}</div></body>"
    rows = [(1, "http://h/1", page.format("One", "first", "")), (2, "http://h/2", page.format("Two", "second", "<blockquote>once</blockquote>")), (3, "http://h/3", page.format("Three", "third", ""))]
    rows += [(4, "http://copies/1", rows[0][2]), (5, "http://copies/2", rows[0][2])]
    rows += [(i, f"http://marked/{i}", f"<div>Menu</div><article><h1>Same</h1><p>{i}</p></article>") for i in (6, 7)] + [(8, "http://marked/8", "<div>Menu</div><p>eight</p>")]
    found = {r.page_id: r.main_text for r in page_text.with_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    whole = "Home About All prices in euro One first"
    assert found == {1: "One first", 2: "Two second once", 3: "Three third", 4: whole, 5: whole, 6: "Same 6", 7: "Same 7", 8: "eight"}


def test_notices_inside_an_article_are_found_by_alignment(spark):
    # Made-up pages: the same named box stands in each article; plain paragraphs may repeat, too.
    page = "<nav>Home</nav><article><h1>{0}</h1><div class=box><p>Our shop is open</p></div><p>All rights reserved</p><p class=lead>text of {0}</p><p>more about {0} here</p></article>"
    rows = [(i, f"http://h/{i}", page.format(name)) for i, name in enumerate(("One", "Two", "Three"))]
    # The article of these two pages is the same and stands in a named element; only their titles differ.
    copy = "<article><h1>{}</h1><div class=body><p>a longer text that both pages have</p></div></article>"
    rows += [(i, f"http://copies/{i}", copy.format(i)) for i in (3, 4)] + [(5, "http://alone/", rows[0][2])]
    found = {r.page_id: r.main_text for r in page_text.with_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    expected = {i: f"{name} All rights reserved text of {name} more about {name} here" for i, name in enumerate(("One", "Two", "Three"))}
    expected |= {i: f"{i} a longer text that both pages have" for i in (3, 4)}
    assert found == expected | {5: "One Our shop is open All rights reserved text of One more about One here"}


def test_elements_around_a_whole_page_are_no_menus():
    article = "<article><h1>Head</h1><p>text</p><div class=share><p>tell</p></div><ol class=comments><li><article class=comment>me too</article></ol></article>"
    for around in ("div class=no-sidebar", "div class='content with sidebar'", "section class=comments-open", "div class=elementor-widget", "form"):
        for inner, text in ((article, ["Head", "text"]), ("<h1>Head</h1><p>text</p><div class=menu>Home</div>", ["Head", "text"])):
            page = f"<body><nav>Home</nav><{around}>{inner}</{around.split()[0]}><div class=sidebar>more</div></body>"
            slots = page_text.article_slots(page_text.skeleton(page))
            assert [t for path, t in page_text.blocks(page) if path in slots[0]] == text, page
    assert not any(map(page_text.APART_NAMES.search, ("no-sidebar", "has-sidebar", "content-with-sidebar", "comments-open", "elementor-widget")))
    assert all(map(page_text.APART_NAMES.search, ("top ad", "main-sidebar", "sidebar-left", "comments", "widget_text")))


def test_captions_and_formulas_belong_to_the_article():
    page = "<article><p>If <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds</p><figure><img src=a><figcaption>A curve</figcaption></figure></article>"
    assert page_text.article_texts(page, page_text.article_slots(page_text.skeleton(page)), {}) == ["If x=1 holds", "A curve"]


def test_wrapper_has_optional_and_repeated_groups():
    one, two = (page_text.skeleton(h) for h in ("<ul><li>a<li>b</ul><p>x</p>", "<ul><li>a</ul><h2>y</h2><p>x</p>"))
    assert page_text.expression(page_text.aligned(one, two)) == "<ul>(<li>#</li>)+</ul>(<h2>#</h2>)?<p>#</p>"


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-9, 9, (700, 6))
    x[100:350] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3, x[3].tolist()), (900, None), (901, [0.5, float("nan"), 0.0, 0.0, 0.0, 0.0])]
    raw = spark.createDataFrame([(i, None if v is None else [float(c) / 64 for c in v]) for i, v in rows], "vec_id bigint, embedding array<double>")
    vectors = metric_search.whole_vectors(raw, "vec_id", "embedding")
    found = metric_search.top_k(vectors, vectors.where("id % 20 = 0"), k=20, shard_rows=150).toPandas()
    for query, rows in found.groupby("query_id"):
        scores = x @ x[query]
        best = [i for i in np.lexsort([np.arange(700), -scores]) if i != query][:20]
        assert rows.sort_values("rank").id.tolist() == best and rows.sort_values("rank").score.tolist() == scores[best].tolist()
    assert found.query_id.nunique() == 35
    tree = metric_search.MTree(np.arange(700), x.astype(float), page_rows=5)
    assert any(isinstance(child, metric_search.Node) for child in tree.root.children)
    for query in (0, 101, 699):
        ids, scores = tree.search(query, x[query].astype(float), 30)
        products = x @ x[query]
        assert ids.tolist() == [i for i in np.lexsort([np.arange(700), -products]) if i != query][:30] and scores.tolist() == products[ids].tolist()
    assert metric_search.top_k(vectors.where("false"), vectors.where("false")).count() == 0
