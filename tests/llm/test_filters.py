"""Toxicity, benchmark passages and near duplicates against plain calculations; all texts are made up for the tests."""

import random
import re

import pytest

from infosets.llm import decontamination
from infosets.llm.decontamination import find_benchmark
from infosets.llm.similar_documents import drop_similar, find_similar
from infosets.llm.toxicity import fit_toxicity, score_toxicity

WORDS = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block", [decontamination.BLOCK_CHARS, 300])
def test_passages_match_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    rng = random.Random(5)
    made = lambda n: " ".join(rng.choice(["un", "Deux", "été", "4", "x-y"]) for _ in range(n))
    items = [(i, made(rng.randint(0, 30))) for i in range(20)] + [(20, None), (None, made(12)), (21, "lone"), (21, "lone")]
    docs = [(i, made(rng.randint(0, 60)), "x") for i in range(60)]
    docs += [(60, f"{made(5)} {items[i][1]} {made(5)}", "x") for i in range(20)] + [(61, None, "x"), (62, "", "x"), (63, "lone " * 30_000, "x")]
    windows = {}
    for item, text in items:
        w = words(text)
        for at in range(max(len(w) - 9, 1) if w and item is not None else 0):
            windows.setdefault(tuple(w[at:at + 10]), set()).add(str(item))
    expected = []
    for _, text, _ in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if (names := windows.get(tuple(w[at:at + size]))):
                    hit.update(range(at, at + size))
                    found |= names
        expected.append((len(w), len(hit), sorted(found)))
    found = find_benchmark(spark.createDataFrame(docs, "doc_id long, text string, spans string"),
                           spark.createDataFrame(items, "item_id long, text string")).coalesce(1).collect()
    assert [(r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in found] == expected


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(6)
    base = [[rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(80)] for _ in range(6)]
    docs = []
    for i in range(80):
        text = list(base[i % 6])
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(80)] = rng.choice(["x", "y", "z"])
        docs.append((i, " ".join(text)))
    docs += [(80, None), (81, ""), (82, "two words"), (83, "Two  words!")]
    sets = {i: {tuple(words(t)[a:a + 5]) for a in range(max(len(words(t)) - 4, 1))} if words(t) else set() for i, t in docs}
    links = {i: sum(j != i and len(a & b) >= 0.8 * len(a | b) for j, b in sets.items()) if a else 0 for i, a in sets.items()}
    found = find_similar(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in found} == links and sum(links.values()) > 50


def test_unique_text_survives_a_repeated_id(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = [(1, text), (5, text + " more"), (5, "a text of its own that nothing resembles"), (None, text)]
    left = drop_similar(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {tuple(r) for r in left} == {docs[0], docs[2], docs[3]}


def test_toxic_words_are_found_in_texts_never_seen(spark):
    rng = random.Random(7)
    plain = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(10)]
    made = lambda toxic: " ".join(rng.choices(plain, k=60) + ["vilest"] * toxic + rng.choices(plain, k=20))
    tagger = fit_toxicity(spark.createDataFrame([(made(i % 2), i % 2) for i in range(600)], "text string, toxic int"))
    docs = [(made(i % 2), i % 2, "kept") for i in range(100)] + [(None, 0, "kept"), ("", 0, "kept")]
    found = score_toxicity(spark.createDataFrame(docs, "text string, toxic int, score string"), tagger).collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in found)
    assert {r.text[s.start:s.end] for r in found for s in r.toxic_spans} == {"vilest"}
