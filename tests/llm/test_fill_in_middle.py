"""Infilling examples against a plain calculation; all texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from infosets.llm.fill_in_middle import STRIDE, UnitLanes, fill_in_middle, restored

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_cut(doc_id, text):
    """``n, form, prefix, middle, output`` worked out unit by unit."""
    units = UNITS.findall(text or "")
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text or ""
    if draws[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_lanes_reach_every_rank():
    rng = random.Random(1)
    for size in (0, 1, STRIDE, STRIDE + 1, STRIDE**2 * 3):
        text = "".join(rng.choice(["é", "b ", "\n", " ", "語", "c"]) for _ in range(size))
        units = UNITS.findall(text)
        lanes = UnitLanes(np.frombuffer(text.encode(), np.uint8))
        assert lanes.units == len(units)
        for rank in {0, 1, len(units) // 2, len(units)} & set(range(len(units) + 1)):
            assert lanes.offset(rank) == len("".join(units[:rank]))


def test_examples_match_a_plain_calculation(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["été ", "\t", "word", "\r\n", " ", "😀", ".", "<", "S>"]) for _ in range(rng.randint(0, 60)))
             for _ in range(300)]
    texts += [None, "", " ", "x", "  y", "a <P> b", "< P>", "long " * 50_000, " end \n"]
    rows = [(i // 2 if i % 7 else None, t, "kept", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, cut long")
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "cut", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    found = made.withColumn("back", restored(F.col("output"), F.col("form"))).orderBy("cut").collect()
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    for row, r in zip(rows, found, strict=True):
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_cut(*row[:2])
        assert r.back == (row[1] or "")


@pytest.mark.parametrize("rate,forms", [(0, {"plain"}), (100, {"spm"})])
def test_rates(spark, rate, forms):
    docs = spark.range(40).selectExpr("id as doc_id", "'some words here' as text")
    assert {r.form for r in fill_in_middle(docs, rate=rate, suffix_first=100).collect()} == forms


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
