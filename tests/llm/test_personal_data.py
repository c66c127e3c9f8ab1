"""Personal data against plain patterns and on spellings held out from training; all values are made up for the tests."""

import random
import re

import numpy as np
import pytest

from infosets.llm.personal_data import added_spans, find_personal_data, fit_tagger, loosen, pattern_spans, training_texts


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9)
    return total % 10 == 0


PLAIN = {
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(re.sub("[^0-9]", "", t)) <= 19 and luhn(re.sub("[^0-9]", "", t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15),
}


@pytest.mark.parametrize("signs, longest", [("0012.", 30), ("05. -", 40), ("+059 ()-.", 40), ("1٣.+ ", 30)])
def test_numbers_match_the_plain_patterns(signs, longest):
    rng = random.Random(signs)
    for _ in range(3000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(0, longest)))
        expected = [(k, *m.span()) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, text) if ok(m[0])]
        assert [s for s in pattern_spans(text) if s[0] != "email"] == expected, text


def card(rng):
    digits = "".join(rng.choice("0123456789") for _ in range(15))
    digits += next(d for d in "0123456789" if luhn(digits + d))
    return " ".join(re.findall("....", digits))


def person(rng):
    words = [rng.choice(["lorem", "ipsum", "dolor", "sit", "12", "2021"]) for _ in range(40)]
    words[rng.randrange(40)] = rng.choice([
        lambda: f"{rng.choice(['ann', 'bo', 'cy'])}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.org",
        lambda: ".".join(str(rng.randrange(256)) for _ in range(4)), lambda: card(rng),
        lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"])()
    return " ".join(words)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    return fit_tagger(spark.createDataFrame([(person(rng),) for _ in range(400)], "text string"))


def test_tagger_finds_spellings_that_patterns_miss(tagger):
    rng, change = random.Random(2), np.random.default_rng(2)
    missed, added = set(), set()
    for i in range(300):
        text = person(rng)
        loose, spans = loosen(text, pattern_spans(text), change)
        known = pattern_spans(loose)
        missed |= {(i, *s) for s in spans if s not in known}
        added |= {(i, *s) for s in added_spans([loose], [known], tagger)[0]}
    assert len(missed) > 100
    assert len(missed & added) >= 0.8 * len(missed) and len(missed & added) >= 0.9 * len(added)


def test_odd_rows_and_clashing_columns(spark, tagger):
    long = "x" * 300_000 + " a@b.org " + "9" * 300_000
    rows = [(1, None, "a"), (1, "", "a"), (2, "at a@b.org", "a"), (2, "at a@b.org", "a"), (3, long, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tagged_spans string")
    found = find_personal_data(docs, tagger).coalesce(1).collect()
    assert [[tuple(s) for s in r.pattern_spans] for r in found] == [
        [], [], [("email", 3, 10)], [("email", 3, 10)], [("email", 300_001, 300_008)]]
    assert find_personal_data(docs.limit(0), tagger).count() == 0


def test_training_draws_pieces_of_long_texts_once(spark):
    docs = spark.createDataFrame([("word 12345678 " * 2_000,)] * 3 + [(None,), ("no sign",)], "text string")
    pieces = [r.text for r in training_texts(docs, max_texts=1_000).collect()]
    assert pieces and len(pieces) == len(set(pieces)) and max(map(len, pieces)) == 2_000
    assert fit_tagger(docs.limit(0)).tag(np.ones((1, 64), np.int64)).shape == (1, 64)
