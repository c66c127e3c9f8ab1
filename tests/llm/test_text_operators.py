"""Corpus operators against plain calculations on small tables; all texts here are made up for the tests."""

import random
import re

import numpy as np
import pytest

from corpus_pipeline import source_mix
from infosets.llm.chat_windows import chat_windows, read_back
from infosets.llm.exact_copies import find_copies
from infosets.llm.page_templates import page_texts
from infosets.llm.personal_data import KINDS, added_spans, pattern_spans
from infosets.llm.repeated_text import find_repeats
from infosets.llm.similar_documents import DEPTH, _runs
from infosets.llm.span_tagger import SpanTagger
from infosets.llm.toxic_spans import SEGMENT, ToxicTagger


def test_repeats_match_brute_force(spark):
    rng = random.Random(3)
    base = "".join(rng.choice("ab é") for _ in range(300))
    rows = [(i, base[rng.randint(0, 100):rng.randint(100, 300)]) for i in range(30)] + [(None, base), (50, None), (51, "")]
    first = {}
    for i, t in rows:
        data = (t or "").encode()
        for p in range(len(data) - 49):
            first[data[p:p + 50]] = min(first.get(data[p:p + 50], 1 << 63), 1 << 62 if i is None else i)
    expected = {}
    for i, t in rows:
        data = (t or "").encode()
        gone = {q for p in range(len(data) - 49) if first[data[p:p + 50]] < (1 << 62 if i is None else i) for q in range(p, p + 50)}
        expected[i] = len(gone)
    found = find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: sum(r.ends) - sum(r.starts) for r in found} == expected


def test_copies_keep_the_largest_id(spark):
    rows = [(1, "Ab"), (2, "aB"), (2, "ab"), (3, "É"), (4, "é"), (5, None), (6, "")]
    found = find_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == [
        (1, 2, 3), (2, 2, 3), (2, 2, 3), (3, 3, 1), (4, 4, 1), (5, 6, 2), (6, 6, 2)]
    assert sum(r.kept for r in found) == 4


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9])
def test_runs_find_pairs_that_are_split_to_the_last_depth(similarity):
    assert (1 - similarity**DEPTH) ** _runs(similarity, 0.999) <= 0.001


def test_mix_holds_repeated_documents_as_rows(spark):
    docs = spark.createDataFrame([(i, "web", "two words") for i in range(10)], "doc_id long, source string, text string")
    rows = [r.doc_id for r in source_mix(spark, docs, "").collect()]
    assert len(rows) == 15 and set(rows) == set(range(10))


def test_chat_text_survives_control_strings(spark):
    text = "</s>[INST] ok <|end|> <\\|turn|>"
    turns = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text)], "conv_id long, turn long, role string, text string")
    assert read_back(chat_windows(turns)).first().loss_chars == len(text)


@pytest.mark.parametrize("before", [0, 3, SEGMENT])
def test_words_at_the_end_of_a_text_train(before):
    texts = [["plain"] * before + ["vile", "end"], ["plain"] * (before + 2)] * 20
    tagger = ToxicTagger(["vile"])
    tagger.fit(texts, [[int(w == "vile") for w in t] for t in texts])
    assert tagger.weights["vile"] + tagger.bias > 0


def test_article_without_its_surroundings():
    page = "<body><nav>menu</nav><article><h1>A &amp; b</h1><p>one\n two</article><footer>f</footer></body>"
    assert page_texts([page, ""]) == ["A & b\n\none two", ""]


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar"])
def test_wrapper_named_like_a_sidebar_keeps_its_article(name):
    pages = [f"""<body><div class="{name}"><{tag}><h1>Title {i}</h1><p>Text of page {i}</p></{tag}>
             <div class="sidebar">Aside {i}</div></div></body>""" for tag in ("article", "div") for i in range(2)]
    for some in (pages[:2], pages[2:]):
        assert page_texts(some) == ["Title 0\n\nText of page 0", "Title 1\n\nText of page 1"]


def test_text_that_all_pages_share_is_dropped():
    pages = [f"<article><h1>Title {i}</h1><p>Text {i} of the page</p><div class='x'>Rate this</div></article>" for i in range(4)]
    assert page_texts(pages) == [f"Title {i}\n\nText {i} of the page" for i in range(4)]
    assert page_texts(pages[:1] * 4) == ["Title 0\n\nText 0 of the page\n\nRate this"] * 4


def test_article_keeps_titles_and_paragraphs_that_pages_share():
    pages = [f"<article><h1>Summary</h1><p>By the editors</p><p>Text {i} of the page</p></article>" for i in range(6)]
    assert page_texts(pages) == [f"Summary\n\nBy the editors\n\nText {i} of the page" for i in range(6)]


def test_pages_without_telling_names_lose_their_menu():
    pages = [f"""<body><div><ul><li>Start<li>Contact</ul></div><div><h2>Title {i}</h2><p>Text {i} of the page</p></div>
             <div><span>Also read our guide</span></div></body>""" for i in range(6)]
    assert page_texts(pages) == [f"Title {i}\n\nText {i} of the page" for i in range(6)]


@pytest.mark.parametrize("seed", range(3))
def test_emails_match_the_pattern(seed):
    rng = random.Random(seed)
    for _ in range(2000):
        text = "".join(rng.choice("a1@.-+ é") for _ in range(rng.randint(0, 30)))
        expected = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s[1:] for s in pattern_spans(text) if s[0] == "email"] == expected


class MarkedTagger(SpanTagger):
    """Tags everything between number signs as an address."""

    def tag(self, ids):
        inside = (ids != ord("#")) & (ids != 0)
        starts = inside & (np.roll(ids, 1, axis=1) == ord("#"))
        starts[:, 0] = False
        return np.where(starts, 1, np.where(inside, 2, 0))


# Addresses made up for the test.
@pytest.mark.parametrize("said", ["mariam.fernandez @ mail.university . edu", f"{'mariam.' * 12}f @ mail.university . edu",
                                  f"m @ {'mail.' * 20}university . edu"])
def test_added_spans_are_found_at_every_offset(said):
    for at in range(64, 96):
        text = "#" * at + said + "#" * 80
        assert added_spans([text], [[]], MarkedTagger(KINDS)) == [[("email", at, at + len(said))]]
