"""Main text of pages made up here and labelled by hand, and the decoder against all label sequences."""

from __future__ import annotations

import itertools
import re
from html import unescape

import numpy as np
import pytest

from maturecast.llm import page_text

LONG = "The council met on Tuesday and voted for the new tram line after a long debate."
FRAME = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>{}<footer>&copy; Town Paper</footer>'
PAGES = {
    "plain": (f"<html><head><title>T</title></head><body>{FRAME.format(f'<article><h1>Trams</h1><p>{LONG}</p></article>')}</body></html>", f"Trams {LONG}"),
    "head not closed": (f"<html><head><title>T</title><meta charset=utf-8><body>{FRAME.format(f'<article><h1>Trams</h1><p>{LONG}</p></article>')}", f"Trams {LONG}"),
    "neither head nor body closed": (f"<head><title>T</title>{FRAME.format(f'<article><p>{LONG}<p>{LONG}</article>')}", f"{LONG} {LONG}"),
    "class that sounds like an advert": (FRAME.format(f'<article class="promo-study"><h1>Do offers work?</h1><p>{LONG}</p></article>'), f"Do offers work? {LONG}"),
    "sections that sound like links": (
        FRAME.format(f'<article><p>{LONG}</p><section class="related-work"><p>{LONG}</p></section><div id="share-of-market"><p>{LONG}</p></div></article>'), " ".join([LONG] * 3),
    ),
    "asides in an article": (
        FRAME.format(f'<article><p>{LONG}</p><div class="ad">Cheap bikes!</div><form><p>Your mail</p></form><p>Short.</p><div class="share-buttons"><a href="/s">Share</a></div></article>'
                     f'<section id="comments"><p>{LONG}</p></section>'), f"{LONG} Short.",
    ),
    "references and white space": (FRAME.format("<article><p>Caf&eacute;s &amp;\n\t bars&nbsp;&nbsp;open <b>late</b>r</p><script>var a = '<p>no</p>'</script></article>"), "Cafés & bars open later"),
    "no text": ("<article></article>", ""),
    "empty": ("", ""),
    "null": (None, ""),
    "long": (FRAME.format("<article>" + f"<p>{LONG}</p>" * 3000 + "</article>"), " ".join([LONG] * 3000)),
}


def test_pages_labelled_by_hand(spark):
    rows = [(name, html, "old", 1) for name, (html, _) in PAGES.items()] * 2
    found = page_text.extract_main_text(spark.createDataFrame(rows, "url string, html string, text string, n_chars int")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.text == PAGES[row.url][1], row.url


def test_an_empty_table(spark):
    assert page_text.extract_main_text(spark.createDataFrame([], "url string, html string")).count() == 0


def test_sample_pages_keep_exactly_their_article(spark, sf001):
    found = page_text.main_texts(spark, sf001).join(spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html"), "page_id").collect()
    for row in found:
        article = re.search(r"<article>(.*)</article>", row.html or "", re.S)
        assert row.text == " ".join(unescape(re.sub(r"</?(?!b>)[^>]*>", " ", article[1]).replace("<b>", "").replace("</b>", "")).split() if article else [])


@pytest.mark.parametrize("seed", range(5))
def test_decoding_finds_the_best_of_all_label_sequences(seed):
    dice = np.random.default_rng(seed)
    model = page_text.learn_pages()
    rows = page_text._features(page_text.page_blocks(FRAME.format(f"<div><p>{LONG}</p>" + "<h2>One</h2><p>Two</p>" * 2 + "</div>")))
    model._moves = dice.normal(size=(2, 2)) * 2
    scores = [model._weights[[model._index[f] for f in row if f in model._index]].sum(axis=0) for row in rows]

    def total(labels):
        return sum(s[a] for s, a in zip(scores, labels)) + sum(model._moves[a, b] for a, b in itertools.pairwise(labels))

    assert total(model.decode(rows)) == pytest.approx(max(map(total, itertools.product((0, 1), repeat=len(rows)))))
