"""Entropy operators against the five-row dataset and brute-force calculations."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from infosets.operators import entropy

# The five-row dataset rebuilt from a published debug run.
FIVE = [(1, ["E", "F", "P", "S"], 0), (2, ["D", "E"], 0), (3, ["E", "F", "P"], 0),
        (4, ["F", "P", "S"], 1), (5, ["D", "E", "F", "P"], 1)]
EXPECTED = {
    0.500402424: ["E", "F", "P", "FP"],
    0.673011667: ["D", "S"],
    0.950270539: ["DF", "DP", "EF", "EP", "ES", "DFP", "EFP"],
    1.054920168: ["DE", "DS", "FS", "PS", "FPS"],
    1.332179040: ["DEF", "DEP", "DES", "DFS", "DPS", "EFS", "EPS", "DEFP", "DFPS", "EFPS"],
    1.609437912: ["DEFS", "DEPS"],
}


def brute_entropy(rows: list[list[str]], itemset) -> float:
    n = len(rows)
    counts = Counter(tuple(sorted(set(r) & set(itemset))) for r in rows)
    return -sum(c / n * math.log(c / n) for c in counts.values())


def five(spark):
    return spark.createDataFrame(FIVE, "tid long, items array<string>, split_id long")


def test_joint_entropies_of_five_rows(spark):
    cands = [list(s) for names in EXPECTED.values() for s in names]
    got = {"".join(r["itemset"]): r["entropy"] for r in entropy.joint_entropy(five(spark), cands).collect()}
    for value, names in EXPECTED.items():
        for name in names:
            assert got[name] == pytest.approx(value, abs=1e-9)


def test_histogram_sums_to_n(spark):
    hist = entropy.pattern_histogram(five(spark), [["D", "E"], ["F", "P", "S"]])
    totals = {tuple(r[0]): 0 for r in hist.select("itemset").collect()}
    for r in hist.collect():
        totals[tuple(r["itemset"])] += r["n"]
    assert set(totals.values()) == {5}


def _random_rows(seed: int, n: int = 60, items: str = "abcdefgh"):
    rnd = random.Random(seed)
    return [sorted(set(rnd.sample(items, rnd.randint(0, 5)))) for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
def test_rank_extensions_equal_brute_force(spark, seed):
    rows = _random_rows(seed)
    tx = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "tid long, items array<string>")
    feats = spark.createDataFrame([(x,) for x in "abcdefghz"], "item string")
    ranked = entropy.rank_extensions(tx, feats, ["a", "c"], top=None).collect()
    assert len(ranked) == 7
    for r in ranked:
        assert r["entropy"] == pytest.approx(brute_entropy(rows, ["a", "c", r["item"]]), abs=1e-12)
    assert [r["rank"] for r in ranked] == list(range(1, 8))


def test_extension_counts_add_up(spark):
    rows = _random_rows(3)
    tx = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "tid long, items array<string>")
    feats = spark.createDataFrame([(x,) for x in "abcdefgh"], "item string")
    table = entropy.extension_counts(tx, feats, ["a", "b"]).collect()
    per_pattern = {}
    for r in table:
        per_pattern.setdefault(tuple(r["pattern"]), set()).add(r["n_with"] + r["n_without"])
    assert all(len(v) == 1 for v in per_pattern.values())
    assert sum(next(iter(v)) for v in per_pattern.values()) == len(rows)


def test_subset_entropies_are_marginals(spark):
    rows = _random_rows(4)
    tx = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "tid long, items array<string>")
    hist = entropy.pattern_histogram(tx, [["a", "b", "c", "d"]])
    subs = entropy.subset_entropies(hist, len(rows)).collect()
    assert len(subs) == 14
    for r in subs:
        assert r["entropy"] == pytest.approx(brute_entropy(rows, r["subset"]), abs=1e-12)
        assert r["entropy"] <= brute_entropy(rows, "abcd") + 1e-12


def test_upper_bound_holds(spark):
    rows = _random_rows(5, n=80)
    tx = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "tid long, items array<string>")
    b = list("abcdef")
    counted = entropy.pattern_histogram(tx, entropy.all_subsets(b, 2))
    feats = spark.createDataFrame([(x,) for x in b], "item string")
    singles = entropy.item_entropies(tx, feats).select("item", "entropy")
    cands = spark.createDataFrame([(c,) for c in entropy.all_subsets(b, 3)], "itemset array<string>")
    bounds = entropy.entropy_upper_bound(cands, counted, singles, len(rows)).collect()
    assert len(bounds) == 20
    for r in bounds:
        x = r["itemset"]
        exact = brute_entropy(rows, x)
        assert r["bound"] >= exact - 1e-12
        pair_terms = [brute_entropy(rows, p) + brute_entropy(rows, [f for f in x if f not in p])
                      for p in combinations(x, 2)]
        assert r["bound"] == pytest.approx(min([sum(brute_entropy(rows, [f]) for f in x)] + pair_terms), abs=1e-12)


def test_pair_entropies_equal_brute_force(spark):
    rows = _random_rows(6, n=40, items="abcde")
    tx = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "tid long, items array<string>")
    feats = spark.createDataFrame([(x, i) for i, x in enumerate("abcdez")], "item string, feature_idx long")
    got = {tuple(r["itemset"]): r["entropy"] for r in entropy.pair_entropies(tx, feats).collect()}
    assert len(got) == 15
    for (a, b), h in got.items():
        assert h == pytest.approx(brute_entropy(rows, [a, b]), abs=1e-12)


def _plain_histogram(rows, itemset):
    return Counter(tuple(sorted(set(r) & set(itemset))) for r in rows)


def test_candidates_beyond_the_plan_equal_plain_counts(spark, monkeypatch):
    rows = _random_rows(7, n=50) + [[]] * 3
    tx = spark.createDataFrame([(r,) for r in rows], "items array<string>").repartition(4)
    cands = entropy.all_subsets("abcdefgz", 3) + [list("abcdefgh"), ["z"], ["b", "a", "b"]]
    for limit in (256, 5):
        monkeypatch.setattr(entropy, "LITERAL_CANDIDATES_MAX", limit)
        found = {}
        for r in entropy.pattern_histogram(tx, cands).collect():
            found.setdefault(tuple(r["itemset"]), Counter())[tuple(r["pattern"])] += r["n"]
        assert found == {tuple(sorted(set(c))): _plain_histogram(rows, c) for c in cands}


def test_long_candidates_and_prefixes(spark, monkeypatch):
    monkeypatch.setattr(entropy, "LITERAL_CANDIDATES_MAX", 0)
    names = [f"i{j:03}" for j in range(130)]
    rnd = random.Random(8)
    rows = [rnd.sample(names, 40) for _ in range(20)] + [["other"]]
    tx = spark.createDataFrame([(r,) for r in rows], "items array<string>")
    found = {tuple(r["pattern"]): r["n"] for r in entropy.pattern_histogram(tx, [names]).collect()}
    assert found == _plain_histogram(rows, names)
    feats = spark.createDataFrame([(x,) for x in names], "item string")
    table = entropy.extension_counts(tx, feats, names[:20]).collect()
    patterns = _plain_histogram(rows, names[:20])
    assert len(table) == 110 * len(patterns)
    for r in table:
        held = sum(r["item"] in row and tuple(sorted(set(row) & set(names[:20]))) == tuple(r["pattern"]) for row in rows)
        assert (r["n_with"], r["n_with"] + r["n_without"]) == (held, patterns[tuple(r["pattern"])])


def test_many_candidates_in_one_scan(spark):
    tx = spark.createDataFrame([(["i1", "i2"],), (["i2"],), ([],)], "items array<string>")
    cands = spark.range(150_000).selectExpr("array(concat('i', id), concat('i', id + 1)) as itemset")
    found = entropy.pattern_histogram(tx, cands)
    assert found.groupBy("itemset").sum("n").where("`sum(n)` = 3").count() == 150_000
    assert found.where("size(pattern) > 0").count() == 4


def test_patterns_are_found_once_for_each_row(spark, capsys):
    from infosets.operators.entropy import pattern_counts

    rows = spark.createDataFrame([(1, ["a", "b", "c"], ["a"]), (1, ["b"], ["a"])], "g int, items array<string>, prefix array<string>")
    counts = pattern_counts(rows, ["g"], "prefix")
    assert sorted((r["pattern"][0], r["item"] or "", r["n"]) for r in counts.collect()) == [
        (0, "", 1), (0, "b", 1), (1, "", 1), (1, "b", 1), (1, "c", 1)]
    capsys.readouterr()
    counts.explain()
    above_items = capsys.readouterr().out.split("Generate explode")[0]
    assert "pattern" in above_items and "array_contains" not in above_items
