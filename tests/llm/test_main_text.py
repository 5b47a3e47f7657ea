"""Main text of pages made up for the tests."""

import pytest

from kedai.llm import main_text

LONG = "This is a paragraph of the article, and it is long enough to stand out from what lies around it."
MORE = "Another paragraph follows the first one, with <i>words in italics</i>, a <a href=/x>link</a> and an &amp;amp; sign."
MORE_TEXT = "Another paragraph follows the first one, with words in italics, a link and an &amp; sign."
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/c>Contact</a></ul>"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("  \n ", ""), ("plain &lt;text&gt;", "plain <text>"), ("<nav>only a menu</nav>", ""),
    ("<p>one<p>two", "one two"), ("<script>var a = '</p>';</script><style>p{}</style>", ""),
    (f"<head><title>T</title></head><body><nav>{MENU}</nav><article><h1>Title</h1><p>{LONG}<p>Yes.<p>{MORE}</article>"
     f"<footer>&copy; us</footer>", f"Title {LONG} Yes. {MORE_TEXT}"),
    (f"<div class=top>{MENU}</div><div class=text><h2>Title</h2>\n<p>{LONG}\n\n  {LONG}</p><p>No.</p><p>{MORE}</p></div>"
     f"<div>{MENU}</div>", f"Title {LONG} {LONG} No. {MORE_TEXT}"),
    (f"<header><h1>The Daily</h1></header><main><header><h1>Title</h1></header><p>{LONG}</p><form>Your name</form>"
     f"<div class='post-comments'><p>{LONG}</p></div><aside>{LONG}</aside></main>", f"Title {LONG}"),
    (f"<article><p>{LONG}<div id=cookieNotice><p>We use cookies.</p></div><!-- <p>old</p> --><p hidden>x</p><p><b>{LONG}<br>"
     f"<p>End</article>", f"{LONG} {LONG} End"),
    (f"<article class=has-sidebar><![if x]><p>{LONG}</p></article><section class=comments><article><p>{LONG}</p></article>",
     LONG),
])
def test_article_without_its_surroundings(html, text):
    assert main_text.main_text(html or "") == text


def test_pages_of_all_kinds_in_a_table(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (None, None, f"<p>{LONG}", None), (2, "v", "<p>é" * 50_000, "x"),
            (3, "w", "<div>" * 20_000 + "deep" + "<b>" * 20_000 + "</i>" * 20_000, "x")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert sorted((r["page_id"] or 0, r["url"] or "", r["text"]) for r in got.collect()) == [
        (0, "", LONG), (1, "u", ""), (1, "u", ""), (2, "v", " ".join("é" * 50_000)), (3, "w", "deep")]
    assert not main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect()
