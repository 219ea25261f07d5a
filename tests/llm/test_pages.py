import pytest

from fleetpulse.llm.pages import main_text, read_page


def test_article_without_furniture():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li>Menu</li></ul></nav><!-- ad <p> --><div class="top-ad">Buy</div>
    <article><header><h1>Title &amp; more</h1></header><p><b>First&nbsp;line<br>goes  on<p>Second <i>par</i>t
    <form>Search <p>x</p></form><ul><li>One<li>Two</ul><div id='comments'>Nice!</div></article>
    <aside>Side</aside><div role="contentinfo">Legal</div><footer>&copy; us</footer></body></html>"""
    assert read_page(html)[0] == ["Title & more", "First line goes on", "Second part", "One", "Two"]


def test_broken_pages():
    assert read_page(None) == ([], []) and read_page("")[0] == []
    assert read_page("plain a < b &amp")[0] == ["plain a < b &"]
    assert read_page("<p>open <b>bold</i> text")[0] == ["open bold text"]
    assert read_page("<div>" * 3000 + "deep")[0] == ["deep"]
    assert read_page("<!-- never closed <p>x")[0] == []
    assert read_page('<p title="a>b">x</p><p ' + '"' * 5001)[0][0] == "x"


def test_recurring_subtrees_are_removed_per_host(spark):
    page = lambda i, note: f"<body><div>{note}</div><article><p>Shared line</p><p>Text {i}</p></article><p>Tail {i}</p></body>"
    rows = [(i, f"http://a.example/{i}", page(i, "We value you"), "x") for i in range(20)]
    rows += [(100 + i, f"http://b.example/{i}", page(i, "We value you"), "x") for i in range(2)]
    rows += [(200 + i, "http://c.example/", page(7, "One page"), "x") for i in range(20)]
    rows += [(300, None, None, None), (301, "http://a.example/", "", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in main_text(df).collect()}
    assert got[3] == "Shared line\n\nText 3\n\nTail 3"
    assert got[101] == "We value you\n\nShared line\n\nText 1\n\nTail 1"
    assert got[210] == "One page\n\nShared line\n\nText 7\n\nTail 7"
    assert got[300] == got[301] == "" and len(got) == len(rows)
    assert main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("part", [
    '<div class="entry-header"><h1>Title</h1></div>', '<p class="notice-period">Title</p>', '<section class="social-science"><p>Title</p></section>',
])
def test_compound_class_names_do_not_cost_article_text(part):
    for name in ("article", "div"):
        assert read_page(f"<{name}>{part}<p>Text</p></{name}>")[0] == ["Title", "Text"]


def test_adverts_with_changing_words_are_found_by_shape(spark):
    running = "running text that belongs to this page " * 6
    page = lambda i: (f'<body><div class="title"><h1>Title {i}</h1></div><div class="deal">Buy {i}</div><div class="lead">{running}{i}</div>'
                      f'<article><div class="deal">Story {i}</div></article></body>')
    plain = lambda i: f'<body><div class="deal">Only text {i}</div></body>'
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(20)] + [(100 + i, f"http://b.example/{i}", plain(i)) for i in range(20)]
    # The words of the advert on a site of two pages say nothing yet.
    rows += [(200 + i, f"http://c.example/{i}", page(i)) for i in range(2)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == f"Title 7\n\n{running}7\n\nStory 7"
    assert got[107] == "Only text 7"
    assert got[201].split("\n\n")[1] == "Buy 1"


def test_notices_of_one_section_of_a_large_site(spark):
    page = lambda i: f"<body>{'<div>Members only</div>' if i < 150 else ''}<article><p>Text {i}</p></article></body>"
    df = spark.createDataFrame([(i, f"http://a.example/{i}", page(i)) for i in range(3000)], "page_id long, url string, html string")
    assert main_text(df).where("page_id < 200 and text like '%Members%'").count() == 0
