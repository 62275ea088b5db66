"""Pages here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from rivulet.llm.page_text import host, main_text, with_main_text

ARTICLES = [[f"Title {n}", f"First & {word} <paragraph> of the {word} story, long enough to matter.", f"And {n} more words about {word}."]
            for n, word in enumerate("cats dogs hens cows bees ants goats crows frogs toads carp seals mice rats pigs owls wasps".split())]
MENU = '<li><a href="/a">Home</a></li><li><a href="/b">All articles</a><li><a href="/c">About this site</a>'


def escaped(text):
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&#62;")


def blocks(parts):
    title, *rest = parts
    return f"<h1>{title}</h1>" + "".join(f"<p>{p[:5]}<b>{escaped(p[5:9])}</b>{escaped(p[9:])}" for p in rest)


TEMPLATES = {
    "article": lambda a: f"""<!doctype html><html><head><title>t</title><style>p{{}}</style></head><body class="has-sidebar">
        <nav><ul>{MENU}</ul></nav><div class=page><article>{blocks(a)}<aside>See also</aside></article></div>
        <section id="comments"><article>I read {a[0]} and it is far longer than it should be, like this comment, which never ends.
        </article></section><footer>&copy; example</footer></body></html>""",
    "divs": lambda a: f"""<body><form action="/"><div><ul>{MENU}</ul></div><div class="cookie-notice"><p>We use cookies. {a[0]}</p></div>
        <div><div>{blocks(a)}</div><div class="ad">Buy {a[0]} now</div></div>
        <div id="sidebar-2"><p>Weather for {a[0]}</p></div><DIV CLASS='Footer'>Imprint</DIV></form>""",
    "main": lambda a: f"""<script>var x = "</p><p>no";</script><header><h1>The Daily Example</h1></header>
        <main>{blocks(a)}<form><label>Name</label><input><button>Send</button></form>
        <div class=post-comments><p>First! {a[0]}</p></div></main><!-- <p>hidden</p> --><p style="display: none">secret</p>""",
    "notice": lambda a: f"""<div class=wrapper><article><header><h1>{a[0]}</h1></header><p>This article was brought to you by Example.</p>
        {blocks(a)[len(a[0]) + 9:]}</article></div>""",
}


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(n, f"https://user@{name}.example.org:80/{n}", page(a)) for name, page in TEMPLATES.items() for n, a in enumerate(ARTICLES)]
    rows += [(100, None, None), (101, "", ""), (102, "https://article.example.org/x", "   "), (103, "https://x.org", "<p>" + "long " * 200_000),
             (103, "https://x.org", "<p>" + "long " * 200_000), (None, "https://y.org", "<div>" * 3000 + "deep <i>er")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1)).withColumn("text", F.lit(2))
    return with_main_text(pages).collect()


@pytest.mark.parametrize("name", TEMPLATES)
def test_articles_come_out_of_their_templates(texts, name):
    found = {r.page_id: r.text for r in texts if f"@{name}." in (r.url or "")}
    assert found == {n: " ".join(a) for n, a in enumerate(ARTICLES)}


def test_odd_pages(texts):
    found = [(r.page_id, len(r.text)) for r in texts if r.page_id is None or r.page_id >= 100]
    assert sorted(found, key=str) == [(100, 0), (101, 0), (102, 0), (103, 999_999), (103, 999_999), (None, 7)]


def test_no_pages(spark):
    assert with_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_a_site_with_one_article_keeps_it(spark):
    rows = [(n, "https://x.org/", f"<article><p>Always the same words.</p></article><div>{n}</div>") for n in range(50)]
    assert {r.text for r in with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()} == {
        "Always the same words."}


@pytest.mark.parametrize(("html", "text"), [
    ("a < b &lt;i&gt; &amp;amp;&nbsp;c<br>d", "a < b <i> &amp; c d"),
    ("<p>one<p>two<div class='x", "one two"),
    ("<article><table><tr><td>cell one<td>cell two<tr><td>three</table>", "cell one cell two three"),
    ("<p>w<b>or</b>d</p>\n<ul><li>x<li>y</ul>", "word x y"),
    ("<a title='a > b' href=x>link</a> text that is longer", "link text that is longer"),
])
def test_markup(html, text):
    assert main_text(html) == text


def test_hosts(spark):
    urls = ["HTTP://A.example.org/x", "https://me:pw@b.org:8080?q=http://c.org", None, "no address"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(host(F.col("url"))).collect()
    assert [r[0] for r in rows] == ["a.example.org", "b.org", "", ""]
