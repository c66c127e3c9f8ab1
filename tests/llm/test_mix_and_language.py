"""Source mix, exact copies and languages on small tables; all texts are made up for the tests."""

import random

import pytest

from infosets.llm.exact_copies import drop_copies
from infosets.llm.language import fit_languages, identify_languages
from infosets.llm.source_mix import mix_sources

CLASHING = ["cut", "whole", "_source", "source", "id", "_sha", "_keep_id", "text_sha256", "kept", "size", "pick"]


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    docs = [(i, rng.choice(["a"] * 12 + ["b"] * 4 + ["é", None]), "w " * rng.randint(0, 30)) for i in range(3_000)] + [(3_000, "a", None)]
    size = {s: sum(len(t.split()) for _, x, t in docs if x == s and t) for s in ("a", "b", "é", None)}
    weight, total = {"a": 3, "b": 1, "é": 2, None: 3}, 1.5 * sum(size.values())
    # Sources at their limit of two readings are set aside until the others fit.
    full: set = set()
    while True:
        level = (total - sum(2 * size[s] for s in full)) / sum(weight[s] for s in size if s not in full)
        above = {s for s in size if s not in full and weight[s] * level > 2 * size[s]}
        if not above:
            break
        full |= above
    target = {s: 2 * size[s] if s in full else weight[s] * level for s in size}
    rows = mix_sources(spark.createDataFrame(docs, "doc_id long, source string, text string")).collect()
    assert len(rows) == len(docs) and full
    for s in size:
        own = [r for r in rows if r.source == s]
        assert {round(r.target, 3) for r in own} == {round(target[s], 3)} and {r.source_size for r in own} == {size[s]}
        assert abs(sum(r.repeats * len((r.text or "").split()) for r in own) - target[s]) <= 30
        assert all(0 <= r.repeats <= 2 for r in own)


@pytest.mark.parametrize("apply", [mix_sources, drop_copies])
def test_columns_with_clashing_names_are_kept(spark, apply):
    names = [c for c in CLASHING if c != "source"]
    rows = [(i, "web", f"text {i}", *(f"{c} {i}" for c in names)) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "source", "text", *names])
    found = apply(docs).select(docs.columns).distinct().collect()
    assert sorted(tuple(r) for r in found) == rows
    assert apply(docs.limit(0)).count() == 0


def test_languages_of_texts_never_seen(spark):
    rng = random.Random(8)
    sounds = {"xa": ["ka", "lo", "mi"], "xb": ["thr", "eng", "ust"], "xc": ["жу", "ра", "ми"]}
    made = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=rng.randint(1, 4))) for _ in range(30))
    model = fit_languages(spark.createDataFrame([(x, made(x)) for x in sounds for _ in range(40)] + [(None, "ka"), ("xa", None)],
                                                "lang string, text string"))
    docs = [(x, made(x)) for x in sounds for _ in range(30)] + [("und", None), ("und", ""), ("und", "12 + 3"), ("xb", made("xb") * 3_000)]
    found = identify_languages(spark.createDataFrame(docs, "score string, text string").withColumnRenamed("score", "lang"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found) and len(found) == len(docs)
