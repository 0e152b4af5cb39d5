"""Main text of pages made up for the test."""

import pandas as pd

from ridelake.llm import main_text, queries

LONG = "This paragraph has enough plain words in a row to count as running text for any reader."
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News today</a></li><li><a href="/s">Sport</a></li></ul>'
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>My site</header><nav>{MENU}</nav>
<div class="cookie-notice">We use cookies to make this site work, and you can say no to them at any time you like.</div>
<main><article><header><h1>Caf&eacute;   &amp;&#32;tea</h1></header><p>{LONG}<br>More <b>bold</b>text&nbsp;here.</p><script>document.write("<p>no</p>")</script>
<p>Short.<!-- <p>hidden</p> --><p></p><form><p>Your name please</p><input></form></article>
<section id="comments"><p>{LONG}</p></section></main><aside>{LONG}</aside><footer>&copy; all of us &middot; {LONG}</footer></body></html>"""
EXPECTED = f"Café & tea\n\n{LONG} More boldtext here.\n\nShort."


def test_article_alone_is_kept():
    assert list(main_text.main_texts(pd.Series([PAGE, "", "<p", "<script>x", PAGE.split("</main>")[0]]))) == [EXPECTED, "", main_text.main_texts(pd.Series(["<p"]))[0], "", EXPECTED]


def test_pages_without_article_are_told_by_their_blocks():
    body = f"<div>{MENU}</div><h1>A title of some words</h1><div>{LONG}</div><div>{LONG} {LONG}</div>{MENU}"
    assert main_text.main_texts(pd.Series([body]))[0] == f"A title of some words\n\n{LONG}\n\n{LONG} {LONG}"


def test_blocks_count_words_and_links():
    assert main_text.text_blocks("<p>one <a href='a>b'>two three</a> four</p><nav><a>five</a></nav> six &lt;b&gt;") == [("one two three four", 4, 2, 0), ("five", 1, 1, -1), ("six <b>", 2, 0, 0)]


def test_classifier_knows_its_labels():
    rows = pd.DataFrame([main_text.LABELLED_BLOCKS.split()[k:k + 5] for k in range(0, len(main_text.LABELLED_BLOCKS.split()), 5)])
    place = rows[1].map({"side": -1, "-": 0, "main": 1}).to_numpy()
    features = main_text.block_features(rows[2].astype(int).to_numpy(), rows[3].astype(int).to_numpy(), place, rows[0].to_numpy())
    assert (main_text.block_classifier().predict(features) == (rows[4] == "yes")).all()


def test_columns_and_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, PAGE, "old"), (2, PAGE, None), (None, " ", "old")], "page_id long, html string, text string")
    found = main_text.with_main_text(pages).select("page_id", "text", "n_chars").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, "", 0), (2, EXPECTED, len(EXPECTED)), (2, EXPECTED, len(EXPECTED)), (None, "", 0)], key=str)
    assert main_text.with_main_text(pages.where("false")).count() == 0


def test_every_page_has_a_text(spark, sf_small):
    found = queries.extract_main_text(spark, sf_small)
    assert found.columns == ["page_id", "url", "text", "n_chars"] and found.where("n_chars > 0 AND text NOT LIKE '%©%'").count() == found.count()
