"""Main text of pages and conversations from quotations, on made-up input."""

import random

from pyspark.ml.linalg import Vectors

from velostat.llm.main_text import extract_main_text, is_main, train_block_classifier, tree_rule
from velostat.llm.quotations import link_quotations

# Made-up page: an article among page furniture.
PAGE = """<html><head><title>no</title><script>var a = "<p>no</p>";</script></head><body>
<nav><a href=x>Menu</a></nav><div class="cookie-notice">We use cookies on this site</div>
<article><h1>Head&amp;line</h1><p>First   <b>bo</b>ld <a href=y>link</a>.<p>Short.
<aside>Related reading</aside><form>Your name <input></form></article>
<section id="comments"><article><p>A long reader comment that is not part of the text.</p></article></section>
<footer>&copy; Site</footer></body></html>"""


def test_main_text(spark):
    plain = "<p>" + "many words " * 20 + "<ul><li><a href=x>one</a><li><a href=y>two</a></ul>"
    pages = spark.createDataFrame(
        [(1, "u", PAGE, 0), (1, "u", PAGE, 0), (2, None, None, 0), (3, "w", "", 0), (4, "x", plain, 0)],
        "page_id long, url string, html string, text int")
    rows = sorted(extract_main_text(pages).collect(), key=lambda row: row.page_id)
    assert [row.text for row in rows] == ["Head&line First bold link. Short."] * 2 + [
        "", "", ("many words " * 20).strip()]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_ordinary_markup_keeps_its_article(spark):
    """Made-up pages: a head without an end, and names that only mention page
    furniture."""
    words = "many words " * 20
    pages = [f"<html><head><title>no</title><meta a=b><body><article><p>{words}</article>",
             f"<head><title>no</title><p>{words}",
             f"<body><div class='content no-sidebar'><article class='post comments-open'><p>{words}</article></div>",
             f"<main class=has-sidebar><p>{words}</p><div class='site-sidebar'>{words}</div></main>",
             f"<main><p>{words}</p><div id=comments>{words}</div></main>"]
    table = spark.createDataFrame([(n, "u", html) for n, html in enumerate(pages)],
                                  "page_id long, url string, html string")
    assert [row.text for row in extract_main_text(table).orderBy("page_id").collect()] == [words.strip()] * 5


def test_tree_rule_equals_the_fitted_tree(spark):
    model = train_block_classifier(spark)
    rule = tree_rule(model)
    draw = random.Random(2)
    for _ in range(500):
        row = [value for _ in range(3) for value in (float(draw.randint(0, 90)), draw.randint(0, 10) / 10)]
        row += [float(draw.randint(0, 1)), float(draw.randint(0, 1))]
        assert is_main(row, rule) == (model.predict(Vectors.dense(row)) == 1)


def test_quotations_link_replies(spark):
    # Made-up mails; 1 and 5 open two conversations with the same words.
    mails = [(1, "ann", "Hello all"), (2, "bob", "Hi Ann\nOn Monday Ann wrote:\n> hello  ALL"),
             (5, "cy", "Hello all"), (6, "ann", "Hi Cy\n> Hello all"),
             (7, "cy", "Thanks\n> Hi Cy\n> > Hello all"), (8, "bob", "To both\n> Hi Ann\n>> Hello all"),
             (9, "dee", "What?\n> never sent"), (10, None, None), (10, None, None)]
    rows = link_quotations(spark.createDataFrame(mails, "message_id long, author string, text string"))
    found = {row.message_id: (row.conversation_id, row.turn, row.parent_id, row.text) for row in rows.collect()}
    assert found == {1: (1, 0, None, "Hello all"), 2: (1, 1, 1, "Hi Ann"), 5: (5, 0, None, "Hello all"),
                     6: (5, 1, 5, "Hi Cy"), 7: (5, 2, 6, "Thanks"), 8: (1, 2, 2, "To both"),
                     9: (9, 0, None, "What?"), 10: (10, 0, None, "")}
    assert not [node for node in ("Python", "Arrow") if node in rows._jdf.queryExecution().toString()]
