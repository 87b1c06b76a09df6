import re

import pytest

from basketlake.llm import html_text

#: Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="no-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">About us</a></ul></nav>
<div class="cookie-notice">We use cookies for everything that there is and that one can think of.</div>
<article><h1>Title &amp; more</h1><p><b>First
  <i>para</i>graph.<br><p>Tu.</p><div class="ad">Buy this now, it is the best that you can get anywhere.</div>
<p>Caf&eacute; &#x2603; 1 &lt; 2 </p><ul><li>one<li>two</ul><section id="comments"><p>A reader says that this is a very good page.</p></section></article>
<aside><p>Other stories that you may like to read as well as this one.</p></aside><form>Name <input> <button>Send</button></form>
<footer>Imprint</footer>"""


@pytest.mark.parametrize(
    "html, text",
    [
        (PAGE, "Title & more First paragraph. Tu. Café ☃ 1 < 2 one two"),
        ("", ""),
        ("plain text", "plain text"),
        ("<article><h1>Hi.</h1></article><div class=ad>A long advert about nothing at all, and more of it.</div>", "Hi."),
        ("<nav><a>x</a></nav>", ""),
        ("<div><a>1</a><a>2</a><a>3</a></div><div><p>Long text in a page without an article.</p><p>Ok.</p><p>Another long text at its end.</p></div>"
         "<div><a>4</a><a>5</a><a>6</a><a>7</a><a>8</a></div><div><a>4</a><a>5</a><a>6</a><a>7</a><a>8</a></div><div><a>9</a></div>",
         "Long text in a page without an article. Ok. Another long text at its end."),
        ("<div><p>The main text of this page lies in a plain element.</p><p>It goes on for one more paragraph.</p></div>"
         "<article><a>1</a><a>2</a><a>3</a><a>4</a></article>",
         "The main text of this page lies in a plain element. It goes on for one more paragraph."),
        (f"<div><a>1</a><a>2</a><a>3</a></div><h1>Short title</h1><p>{'long ' * 60}</p><p>{'text ' * 60}</p><p>Ok.</p><div><a>4</a><a>5</a></div>",
         f"Short title {'long ' * 60}{'text ' * 60}Ok."),
        (f"<section><div><h1>Title</h1></div><div>Intro.</div><div>{'long ' * 60}</div><div>Ok.</div></section><div><p><a>4</a><a>5</a></p></div>",
         f"Title Intro. {'long ' * 60}Ok."),
        ('<div class="has-sidebar"><article class="post category-social"><p>Text.</p></article><div class="sidebar">Other.</div></div>', "Text."),
        ('<article class="social"><p>Text.</p><div class="ad-box">Buy.</div></article>', "Text."),
        ('<div id="sidebar"><p>All but one letter of the page is in here.</p></div><p>x</p>', "x"),
        ('<article><p>Short.</p></article><div class="comments"><p>A reader says much more than the article does.</p></div>', "Short."),
        ("<article>" + "<p>word</p>" * 50_000 + "</article>", " ".join(["word"] * 50_000)),
        ("<b>" * 3000 + "deep", "deep"),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


#: A made-up story, and text around it that is longer than the story.
STORY = "<h1>A title</h1><p>The first paragraph of the story has some length to it.</p><p>Short.</p><p>The last one is as long as the first one is.</p>"
TEXT = "A title The first paragraph of the story has some length to it. Short. The last one is as long as the first one is."
OTHER = "<p>" + "Something else that is not the story, and that goes on and on. " * 8 + "</p>"
LINKS = "<a href=1>One more page</a>", "<a href=2>Another page</a>", "<a href=3>The third page</a>"


@pytest.mark.parametrize("story", [f"<article>{STORY}</article>", f"<main>{STORY}</main>", f'<div class="post-content">{STORY}</div>'])
@pytest.mark.parametrize(
    "page",
    [
        '<div class="footer">{other}</div>',
        '<div class="site-footer">{other}</div>',
        '<div id="siteFooter">{other}</div>',
        '<div class="left-sidebar">{other}</div>',
        '<div class="col-4 right-rail">{other}</div>',
        '<div class="user-comments">{other}{other}</div>',
        '<section id="reader-comments"><h2>What readers say</h2>{other}</section>',
        '<ol class="commentlist"><li class="comment-body">{other}</ol>',
        '<div class="ad-slot">{other}</div>',
        '<div class="google-ad">{other}</div>',
        '<div class="styles_footer__a8d3f">{other}</div>',
        '<div><h3>Comments (12)</h3><div>{other}</div>{other}</div>',
        '<div style="display: none">{other}</div>',
    ],
)
def test_boilerplate_of_any_length_goes(story, page):
    part = page.format(other=OTHER)
    assert html_text.main_text(f"<body>{story}{part}</body>") == TEXT
    assert html_text.main_text(f"<body>{part}{story}</body>") == TEXT
    inside = story.replace("<p>Short", f"{part}<p>Short")
    assert html_text.main_text(f"<body>{inside}</body>") == TEXT


@pytest.mark.parametrize(
    "page",
    [
        '<div class="header"><h1>Site</h1></div><div class="content-sidebar-wrap"><article>{story}</article></div>',
        '<div class="page sidebar"><main>{story}</main></div>',
        '<div class="has-sidebar category-ads comments-open"><div class="post-header"><p>A title</p></div>{rest}</div>',
        '<article class="post tag-comments">{story}<div>{links}</div></article>',
        '<article><ul><li>{links}</ul>{story}<h2>More</h2><ul><li>{links}</ul></article>',
        '<article>{story}</article><article><h3><a href="x">Next story</a></h3>{other}</article>',
        '<article>{story}<h2>Related articles</h2>{other}</article>',
        '<article><h4>Comments</h4>{other}<h1>A title</h1>{rest}</article>',
    ],
)
def test_story_stays_whole_in_any_layout(page):
    rest = STORY.partition("</h1>")[2]
    assert html_text.main_text(page.format(story=STORY, rest=rest, other=OTHER, links="<li>".join(LINKS))) == TEXT


def test_links_inside_a_story_stay():
    page = "<article><p>Long text before the links of this page.</p><ul><li><a>One</a><li><a>Two</a></ul><p>Long text after the links of this page.</p></article>"
    assert html_text.main_text(page) == "Long text before the links of this page. One Two Long text after the links of this page."


def test_rows_and_other_columns_stay(spark):
    rows = [(1, "<p>a b", "x"), (1, "<p>a b", "x"), (2, None, None), (None, "<p>c", "y")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = html_text.extract(pages.withColumnRenamed("text", "a b"))
    assert found.columns == ["page_id", "a b", "text"]
    assert sorted(map(str, found.collect())) == sorted(map(str, [f"Row(page_id={i}, a b={x!r}, text={t!r})" for i, x, t in
                                                              [(1, "x", "a b"), (1, "x", "a b"), (2, None, ""), (None, "y", "c")]]))
    assert html_text.extract(pages).columns == ["page_id", "text"]
    assert html_text.extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_articles_of_the_tables(spark, data_dir, scale):
    """The pages hold one article each, whose text is plain once its tags are gone."""
    import html

    pages = spark.read.parquet(f"{data_dir}/{scale}/pages.parquet")
    found = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    for row in pages.collect():
        article = (re.findall(r"(?s)<article>(.*?)</article>", row.html or "") or [""])[0]
        parts = [html.unescape(re.sub(r"</?(b|i|a)\b[^>]*>", "", x)) for x in re.split(r"</?(?:p|h1|br|div|ul|li)\b[^>]*>", article)]
        assert found[row.page_id] == " ".join(" ".join(x.split()) for x in parts if x.strip())
