"""Main text of small made-up pages."""

from eventide.llm import pages

CASES = {
    1: ("<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One\n <b>tw</b>o&nbsp;x<br>three<p>four <span class=\"share-bar\">Share</span>"
        "<aside>Side</aside></article><section id=comments><p>Nice!</p></section><footer>&copy; me</footer>", "A & B One two x three four"),
    2: ("<main><p>Only main</p><form>Mail <input></form></main><p>after", "Only main"),
    3: (None, ""), 4: ("", ""), 5: ("plain text &lt;b&gt; &#233;", "plain text <b> é"), 6: ("<article></article>", ""),
    7: ("<article><p>kept<article class='comment'>no</article></p>", "kept"),
}


def test_markup_decides(spark):
    rows = [(i, None if i == 5 else f"http://a.example/{i}", h, "x") for i, (h, _) in CASES.items()] + [(1, "http://a.example/1", CASES[1][0], "x")]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(found) == len(rows)
    assert {r.page_id: r.text for r in found} == {i: t for i, (_, t) in CASES.items()}


def test_marks_on_the_layout_do_not_cost_the_article(spark):
    body = "the article itself " * 5
    teaser, comment = "<article>a teaser</article>", f"<section class=comments><article>{'a long comment ' * 20}</article></section>"
    cases = {
        f"<div class='has-sidebar'><article>{body}</article></div>": body,
        f"<article class='post category-social'>{body}</article>{comment}": body,
        f"<div class='sidebar-right'><article>{body}</article>{comment}</div>{teaser}": body + "a teaser",
        f"<main><p>{body}</p>{teaser}</main>": body + "a teaser",
        f"<main class='sidebar-right'>{body}</main>{teaser}": body + "a teaser",
        f"<div>{body}</div><section class='related'>{teaser}</section>": body,
        f"<article><div class='sidebar-right'>{body}</div></article>{comment}": body,
        f"<div class='sidebar-right'><p>{body}</p></div>{comment}": body,
        f"<form><nav>menu</nav><article>{body}<form>your address <button>go</button></form></article></form>": body,
        f"<form><div>{body}</div></form>": body,
        f"<div>{body}</div><form>search this site</form>": body,
    }
    rows = [(i, f"http://d{i}.example/", h) for i, h in enumerate(cases)]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: text.strip() for i, text in enumerate(cases.values())}


def test_runs_repeated_within_a_host_go(spark):
    menu = "<div>start news sport culture weather contact about us imprint terms</div>"
    rows = [(i, f"http://b.example/{i}", f"<body>{menu}<div>page {i} tells {' '.join(f'w{i}x{k}' for k in range(30))}</div></body>") for i in range(6)]
    rows += [(i, "http://c.example/copy", "<div>the same long page without any mark of an article at all</div>") for i in range(10, 20)]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i].startswith(f"page {i} tells") and found[i].endswith(f"w{i}x29") for i in range(6))
    assert all(found[i].startswith("the same long page") for i in range(10, 20))
    assert pages.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
