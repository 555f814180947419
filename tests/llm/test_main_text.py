"""Main text of made-up pages."""

import random

from keepwell.llm.main_text import Page, extract_main_text

BOILERPLATE = [
    "<nav><ul><li><a href='/x'>Menu one</a><li><a href='/y'>Menu two</a></ul></nav>",
    "<div class=\"site-header\"><a href=/>Made-up site</a> since 1999</div>",
    "<div class='ad'>Buy the invented thing now, it is a very good thing to buy.</div>",
    "<aside><p>Other stories that one could read on this invented site today.</p></aside>",
    "<div id='cookieNotice'>We use cookies, as every made-up site does, to make things better.</div>",
    "<form action=/s><label>Search</label><input name=q><button>Go</button></form>",
    "<section id=comments><h3>Comments</h3><article><p>First! I read all of it, and I do not agree with any of the words in it.</p></article></section>",
    "<script>var x = '<p>not text</p>';</script><style>p { margin: 0 }</style><!-- <p>nor this</p> -->",
    "<div role=contentinfo>&copy; nobody</div>",
    "<footer><p>Imprint and so on, with a line of text that is fairly long for a footer.</p></footer>",
]


def made_page(rng, wrap):
    """A page with known text: the article between pieces of boilerplate."""
    words = lambda n: [rng.choice(["tea", "Wörter", "of", "long", "R&amp;D", "<b>bold</b>", "<a href='#'>link</a>", "5&nbsp;km", "it&#39;s"]) for _ in range(n)]
    blocks = [" ".join(words(5))] + [" ".join(words(rng.randint(3, 80))) for _ in range(rng.randint(2, 9))]
    plain = [b for b in blocks]
    for tag, text in {"&amp;": "&", "<b>": "", "</b>": "", "<a href='#'>": "", "</a>": "", "&nbsp;": " ", "&#39;": "'"}.items():
        plain = [p.replace(tag, text) for p in plain]
    body = f"<h1>{blocks[0]}</h1>" + "".join(rng.choice(["<p>{}</p>\n", "<p>{}", "<ul><li>{}</ul>", "<div><p>{}</p></div>", "<h2>{}</h2>"]).format(b) for b in blocks[1:])
    before, after = (rng.sample(BOILERPLATE, rng.randint(1, 8)) for _ in range(2))
    return f"<!DOCTYPE html><html><head><title>Made up</title></head><body class='has-sidebar'>{''.join(before)}{wrap[0]}{body}{wrap[1]}{''.join(after)}</body></html>", " ".join(plain)


def test_made_pages():
    rng = random.Random(8)
    for wrap in [("<article>", "</article>"), ("<main><div>", "</div></main>"), ("<div class=text>", "</div>"), ("<div><div id=page-content><section>", "</section></div></div>")]:
        for _ in range(60):
            html, want = made_page(rng, wrap)
            assert Page(html).main_text() == want, html


def test_odd_pages(spark):
    pages = {1: None, 2: "", 3: "only text &lt;b&gt; here", 4: "<div></div>", 5: "<p>open <b>bold<p>next</i></div> end", 6: "<" * 2000, 7: "<div>" * 3000 + "deep", 8: "a < b <a title='x>y'>c</a>", 9: "<nav>only a menu</nav>"}
    table = spark.createDataFrame([(i, None, html, "x") for i, html in pages.items()], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(table).collect()}
    want = {1: "", 2: "", 3: "only text <b> here", 4: "", 5: "open bold next end", 6: "<" * 2000, 7: "deep", 8: "a < b c", 9: ""}
    assert got == {i: (text, len(text)) for i, text in want.items()}
