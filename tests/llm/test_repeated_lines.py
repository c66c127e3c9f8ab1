"""Dropping of repeated lines against a plain calculation; all texts are made up for the tests."""

import random
from collections import defaultdict

from infosets.llm.repeated_lines import drop_repeated_lines

BLANKS = "\t\n\x0b\x0c\r "
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_drop(rows, min_chars=20, min_docs=3):
    holders = defaultdict(set)
    key = lambda line: line.strip(BLANKS).translate(UPPER)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or max(holders[key(x)]) == (-1 if i is None else i)]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_lines_match_a_plain_calculation(spark):
    rng = random.Random(4)
    pool = ["All rights reserved by É", "all RIGHTS reserved by É\r", "all rights reserved by é", " short line ", "", " " * 20,
            "Exactly twenty chars", "exactly  nineteen c", "Read our other pages too\t", "x" * 500]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 6)))) for i in range(40)]
    rows += [(3, rows[3][1]), (5, "Read our other pages too\nunique"), (None, rows[4][1]), (None, None), (41, ""), (42, "\n"),
             (43, "\n".join(["All rights reserved by É", "a line of its own, but once"] * 20_000))]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in found), key=str) == sorted(plain_drop(rows), key=str)


def test_documents_count_once_and_columns_stay(spark):
    line = "a line that repeats in places"
    rows = [(1, f"{line}\n{line}", "a", 0), (1, line, "b", 0), (2, line, "c", 0)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, key string, n_lines int"))
    assert found.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert {(r.key, r.n_dropped) for r in found.collect()} == {("a", 0), ("b", 0), ("c", 0)}
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, dropped string, n_lines int"), min_docs=2)
    assert {(r.dropped, r.n_lines, r.n_dropped, r.text) for r in found.collect()} == {
        ("a", 2, 2, ""), ("b", 1, 1, ""), ("c", 1, 0, line)}


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
