"""Main text of made-up pages, and the wrappers behind it."""

import json

import pytest

from tidewater.llm.wrappers import article_slots, expression, extract, infer_wrappers, main_text, merge, shape

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="<p>no</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Title &amp; more</h1><p>First <b>bold</b>&nbsp;text<br>next
line<p>Second{more}</article><!-- <p>hidden</p> --><aside>Also read</aside><section id="comments"><p>Nice!</p></section>
<form><p>Your mail</p></form><footer>&copy; us</footer>"""


def texts(spark, rows):
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, html string")
    return {r.page_id: (r.main.text, r.main.n_chars) for r in main_text(pages).collect()}


def test_article_without_the_rest(spark):
    rows = [("https://a.example/1", PAGE.format(more="")), ("https://a.example/2", PAGE.format(more="<p>Third &lt;3")), (None, None), ("x", ""),
            ("https://b.example/", "plain words only"), ("https://b.example/2", "<div><p>one</p><div class='sidebar'>no</div><p>two</p></div>")]
    want = ["Title & more\n\nFirst bold text next line\n\nSecond", "Title & more\n\nFirst bold text next line\n\nSecond\n\nThird <3", "", "",
            "plain words only", "one\n\ntwo"]
    assert texts(spark, rows) == {i: (t, len(t)) for i, t in enumerate(want)}


def alone(page):
    """The text of a page that is the only one of its host."""
    return extract(page.encode(), json.dumps(shape(page)))[0]


@pytest.mark.parametrize("page", [
    '<article><h2 id="related-work">one</h2><p>two</article>', '<main><h2 id="search">one</h2><p>two</main>',
    '<article class="post comments-open"><p>one<p>two</article>', '<div class="content has-sidebar"><p>one<p>two</div>',
    '<html class="no-ads"><p>one<p>two', '<main class="search"><p>one<p>two</main>', '<div data-id="menu"><p>one<p>two</div>',
])
def test_names_that_only_mention_an_aside_keep_the_text(page):
    assert alone(page) == "one\n\ntwo"


@pytest.mark.parametrize("name", ["sidebar", "comment-list", "cookie-notice", "wide Share-Buttons", "ad_slot_2", "site-header", "main-navigation", "left-sidebar",
                                  "page-footer", "user-comments", "commentlist"])
def test_names_of_asides_remove_them(name):
    assert alone(f'<p>one</p><div class="{name}"><p>no</p></div><section id=\'{name}\'>no</section><p>two</p>') == "one\n\ntwo"


def test_what_every_page_of_a_host_says_is_no_article_text(spark):
    page = "<body><div>We moved!</div><h1>{0}</h1><h2>Summary</h2><p>All there is to know about {0}</p><p>Tell your friends</p></body>"
    article = "<body><article><p>Tell your friends</p><p>{}</p></article></body>"
    long = "<p>" + "A long story. " * 100 + "</p><p>Read {} times</p>"
    rows = [("//many/1", page.format("tea")), ("//many/2", page.format("rice")), ("//many/3", page.format("salt") + "<pre>more"),
            ("//one/", page.format("tea")), ("//copies/1", page.format("tea")), ("//copies/2", page.format("tea")),
            ("//main/1", article.format("a")), ("//main/2", article.format("b")), ("//near/1", long.format(1)), ("//near/2", long.format(2))]
    whole, story = "We moved!\n\ntea\n\nSummary\n\nAll there is to know about tea\n\nTell your friends", ("A long story. " * 100).strip()
    got = texts(spark, rows)
    assert [got[i][0] for i in range(len(rows))] == [
        *(f"{x}\n\nSummary\n\nAll there is to know about {x}{more}" for x, more in (("tea", ""), ("rice", ""), ("salt", "\n\nTell your friends\n\nmore"))),
        whole, whole, whole,
        "Tell your friends\n\na", "Tell your friends\n\nb", f"{story}\n\nRead 1 times", f"{story}\n\nRead 2 times"]


def test_an_article_at_several_addresses_stays(spark):
    """Three pages that differ only in a counter, and two that share a heading and a paragraph."""
    counted, shared = "<p>A story of some length.</p><p>Read {} times</p>", "<h2>Summary</h2><p>{} own words</p><p>The same paragraph</p>"
    got = texts(spark, [*(("//a/", counted.format(n)) for n in range(3)), *(("//b/", shared.format(n)) for n in "xy")])
    assert [got[i][0] for i in range(5)] == [*(f"A story of some length.\n\nRead {n} times" for n in range(3)),
                                             *(f"Summary\n\n{n} own words\n\nThe same paragraph" for n in "xy")]


STORY = "<p>A long story, told in a plain element, with many words.</p>"


@pytest.mark.parametrize("page, want", [
    ("<article><p>one</p><svg-icon></svg-icon><p-note>two</p-note></article>", "one\n\ntwo"),
    (f'<div>{STORY}</div><article class="comment"><p>Nice story, I could read it all day long, and did</p></article>', STORY[3:-4]),
    (f"<div>{STORY}</div><article><p>Read this too</p></article>", STORY[3:-4]),
    ("<p title=it's>John's text</p><p data-x=\"a>b\">more</p>", "John's text\n\nmore"),
    ("<p>text</p><div class=page-header>and title</div>", "text\n\nand title"),
    ("<p>one</p><p =====" + "=" * 5000, "one"),
])
def test_nothing_of_the_article_is_lost(page, want):
    assert alone(page) == want


def test_alignment_finds_optional_and_repeated_groups():
    one = shape("<body><h1>a</h1><h2>b</h2><p>c</p><h2>d</h2><p>e</p></body>")
    two = shape("<body><h1>a</h1><div>x</div><h2>b</h2><p>c</p></body>")
    assert expression(one) == "<page><body><h1>#text</h1> ( <h2>#text</h2> <p>#text</p> )+</body></page>"
    both = merge(shape("<body><h1>a</h1><p>c</p></body>"), shape("<body><h1>a</h1><div>x</div><p>b</p><p>c</p></body>"))
    assert expression(both) == "<page><body><h1>#text</h1> (<div>#text</div>)? (<p>#text</p>)+</body></page>"
    assert merge(one, two)[0] == "page"


def test_lists_of_links_are_menus():
    wrapper = shape("<body><div><div><a>x</a></div><div><a>y</a></div></div><p>text <a>link</a></p></body>")
    assert list(article_slots(wrapper)) == ["body/p/#text"]


@pytest.mark.parametrize("tag", ["article", "main"])
def test_lists_of_links_in_an_article_stay(tag):
    links = "<ul><li><a>{}</a></li><li><a>{}</a></li></ul>"
    assert alone(f"{links.format('no', 'no')}<{tag}><p>text</p>{links.format('x', 'y')}</{tag}>") == "text\n\nx\n\ny"


def test_deep_and_broken_markup(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 10 + "</p></p><p <b>>x < y & z"
    text, _ = texts(spark, [("https://c.example/", deep)])[0]
    assert text.startswith("deep")
    assert texts(spark, []) == {}


@pytest.mark.parametrize("depth", [0, 38, 39, 40, 41, 500])
def test_asides_and_articles_count_at_any_depth(depth):
    aside = "<nav>no</nav><div class='sidebar'><div>no</div></div><footer><p>no</footer>"
    assert alone("<div>" * depth + f"{aside}<p>one</p>{aside}<p>two</p>") == "one\n\ntwo"
    article = f"<article><header>one</header>{aside}<p>two</p></article>"
    assert alone("<div>" * depth + f"{aside}<p>no</p>{article}<p>no</p>") == "one\n\ntwo"


def test_a_host_with_many_shapes_is_aligned_in_small_groups(spark):
    """Each page has another subset of the same elements, so every shape is different."""
    tags = ["h1", "p", "ul", "table", "pre", "dl"]
    rows = [("h", "<body>" + "".join(f"<{t}>x</{t}>" for i, t in enumerate(tags) if n >> i & 1)) for n in range(1, 64)] + [("one", "<p>x")]
    found = infer_wrappers(spark.createDataFrame(rows, "host string, html string"), "host", "html", group_shapes=4).collect()
    assert sorted(r.host for r in found) == ["h", "one"]
    wrapper = next(r.wrapper for r in found if r.host == "h")
    assert all(f'"{t}"' in wrapper for t in tags)
