from vaultforge.llm import page_text

# A made-up site: every page has the same frame around its own text.
FRAME = """<!DOCTYPE html><html><head><title>{title}</title><style>p {{ color: red }}</style></head><body>
<div class="top">Welcome to the site</div><nav><a href="/">Home</a></nav>
<div class="content"><h1>{title}</h1><p>{text}</p><p>Second &amp; last   <b>par</b>agraph {title}</p></div>
<div class="bottom">All rights reserved</div><script>var x = "<p>no text</p>";</script></body></html>"""


def texts(df):
    return {r.page_id: r.text for r in df.collect()}


def test_template_of_a_site_is_left_out(spark):
    rows = [(i, f"https://made.example/{i}", FRAME.format(title=f"Title {i}", text=f"Text of page {i} &lt;3")) for i in range(30)]
    found = texts(page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert found == {i: f"Title {i}\n\nText of page {i} <3\n\nSecond & last paragraph Title {i}" for i in range(30)}


def test_article_without_menus_and_comments(spark):
    page = """<header>Site</header><article><header><h1>Head</h1></header><p>One<br>two<p>three
    <div class="comments"><p>First!</p></div><aside>Read more</aside><!-- no --><ul><li>four<li>five</ul></article><footer>End</footer>"""
    found = page_text.extract_text(spark.createDataFrame([(1, "https://a.example/", page)], "page_id long, url string, html string"))
    assert texts(found) == {1: "Head\n\nOne two\n\nthree\n\nfour\n\nfive"}


def test_odd_pages(spark):
    rows = [(1, None, None, "a"), (2, "", "", "a"), (None, "no address", "<p>x", "a"), (3, "https://b.example", "plain < text", "a"),
            (3, "https://b.example", "plain < text", "a"), (4, "https://b.example", "<p>" + "long " * 200_000, None), (5, "https://b.example", "<" * 50_000, "a")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = page_text.extract_text(pages)
    assert found.columns == ["page_id", "url", "html", "text"] and found.count() == 7
    got = texts(found)
    assert (got[1], got[2], got[None], got[3]) == ("", "", "x", "plain < text") and len(got[4]) == 999_999
    assert page_text.extract_text(pages.limit(0)).isEmpty()


def test_names_drop_only_what_they_name_in_full(spark):
    page = """<body class="home has-sidebar"><div id="search" data-kind="nav">Search</div><h2 id="navigation">Finding ways</h2>
    <section id="related-work"><p>Others</p></section><section id="comments"><p>On comments</p></section>
    <div title="class=ad">Kept</div><div class="wide Sidebar">Gone</div><div id=footer>Gone</div><ul class='nav'><li>Gone</ul></body>"""
    found = page_text.extract_text(spark.createDataFrame([(1, "https://a.example/", page)], "page_id long, url string, html string"))
    assert texts(found) == {1: "Search\n\nFinding ways\n\nOthers\n\nOn comments\n\nKept"}


def test_template_of_a_site_with_few_pages(spark):
    rows = [(i, f"https://made{i % 2}.example/{i}", FRAME.format(title=f"Title {i}", text=f"Text of page {i}")) for i in range(5)]
    # Versions of one text, and the only page of its site: no template shows.
    long = "The same long paragraph in both versions of this page"
    rows += [(i, "https://same.example/", f"<div>Top</div><p>{long}</p><p>Version {i}</p>") for i in (5, 6)]
    rows += [(7, "https://one.example/", "<div>Top</div><p>Alone</p>")]
    found = texts(page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert found == {i: f"Title {i}\n\nText of page {i}\n\nSecond & last paragraph Title {i}" for i in range(5)} | {
        i: f"Top\n\n{long}\n\nVersion {i}" for i in (5, 6)
    } | {7: "Top\n\nAlone"}


def test_articles_stay_whole_on_sites_of_any_size(spark):
    """Headings that all articles of a site share are not its template."""
    page = "<div>Top</div><article><h1>Title {0}</h1><h2>Summary</h2><p>Text {0}</p><h2>References</h2><p>Ref {0}</p></article><div>All rights reserved</div>"
    rows = [(100 * n + i, f"https://made{n}.example/{i}", page.format(i)) for n in (1, 2, 9, 10, 11, 40) for i in range(n)]
    found = texts(page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert found == {p: f"Title {p % 100}\n\nSummary\n\nText {p % 100}\n\nReferences\n\nRef {p % 100}" for p, *_ in rows}


def test_adverts_in_a_line_and_teasers():
    page = '<article><p>One <span class="ad">Buy <span>now</span> or <b>never</b></span> two <i class="nav">menu</i>three</p></article>'
    assert page_text.main_text(page, set()) == "One two three"
    teaser = "<article><p>Read this too</p></article><div><p>A much longer text</p><p>of two paragraphs</p></div>"
    assert page_text.main_text(teaser, set()) == "Read this too\n\nA much longer text\n\nof two paragraphs"
