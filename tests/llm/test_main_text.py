"""Main text of made-up pages."""

from __future__ import annotations

import time

from ledgerspark.llm.layouts import labelled_page
from ledgerspark.llm.main_text import Page, extract_main_text, learn_main_text, main_texts

PROSE = "A sentence of the story, long enough to be one. " * 4
PAGE = f"""<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body>
<div class="cookie-notice"><p>We use cookies.</p></div><nav><a href=/a>Home</a> <a href=/b>News</a></nav>
<div id="content"><h1>Title &amp; more</h1><p>{PROSE}<br>next&nbsp;  line<p>Second <b>bold</b> part. {PROSE}</p><script>var x="</p>";</script></div>
<div class="sidebar"><h3>Related</h3><ul><li><a href=/c>Other</a></ul></div>
<section id="comments"><div class="comment"><p>I liked the story a lot, thank you.</p></div></section><footer>&copy; 2020</footer></body></html>"""


def test_article_only():
    text = main_texts([PAGE], learn_main_text())[0]
    prose = PROSE.strip()
    assert text == f"Title & more\n{prose} next line\nSecond bold part. {prose}"


def test_formulas_stay_in_their_sentence():
    formula = """<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow>
<annotation encoding="application/x-tex">E = mc^2</annotation><annotation-xml><apply><eq/><ci>E</ci></apply></annotation-xml></semantics></math>"""
    text = main_texts([PAGE.replace("Second <b>", f"With {formula} second <b>")], learn_main_text())[0]
    assert "\nWith E=mc2 second bold part." in text and "mc^2" not in text


def test_elements_within_a_line_do_not_break_it():
    inside = "super<wbr>cali <ruby>kan<rt>ji</rt></ruby> <acronym>EU</acronym> <output>5</output> H<sub>2</sub>O <x-term>own</x-term> <button>Share</button>end. "
    text = main_texts([PAGE.replace("Second <b>", f"{inside}Second <b>")], learn_main_text())[0]
    assert "\nsupercali kanji EU 5 H2O own end. Second bold part." in text


def test_time_grows_with_the_number_of_unclosed_tags():
    def seconds(tags):
        begun = time.process_time()
        Page("<div><p>" + "<font>x" * tags + "</i><li>" * 100)
        return time.process_time() - begun

    seconds(1_000)
    assert seconds(100_000) < 40 * seconds(10_000)


def test_unseen_layouts():
    trees, clean, whole = learn_main_text(), 0, 0
    for seed in range(10_000, 10_200):
        html = labelled_page(seed)
        text = main_texts([html], trees)[0]
        clean += "o" not in text
        whole += text.count("m") == sum(t.count("m") for _, _, t in Page(html).texts)
    assert clean >= 180 and whole >= 170


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (4, "<div>" * 3000 + "deep"), (5, "<p>&#x41;&bogus; &am"), (5, "<script>x"), (6, "</p></div><li>")]
    pages = spark.createDataFrame([(k, h, "old") for k, h in rows], "page_id long, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "text"] and found.count() == len(rows)
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[1] == texts[2] == texts[6] == ""
    assert extract_main_text(pages.limit(0)).count() == 0
