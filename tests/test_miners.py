"""Greedy and partitioned miners: fixtures, brute force and properties."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from infosets.operators.greedy import greedy_itemset, greedy_itemset_by_group
from infosets.operators.partitioned import PartitionedMiner, single_problem
from infosets.plans.standard import corpus_features, standard_corpus
from tests.conftest import data_folder
from tests.test_entropy import FIVE, brute_entropy


def _five(spark):
    return spark.createDataFrame(FIVE, "tid long, items array<string>, split_id long")


def _feats(spark, items):
    return spark.createDataFrame([(x,) for x in items], "item string")


def brute_greedy(rows, features, k):
    chosen, trace = [], []
    for _ in range(k):
        scored = [(round(brute_entropy(rows, chosen + [f]), 9), f) for f in features if f not in chosen]
        best = min(scored, key=lambda t: (-t[0], t[1]))[1]
        chosen.append(best)
        trace.append((best, brute_entropy(rows, chosen)))
    return trace


def test_greedy_five_rows(spark):
    tr = greedy_itemset(_five(spark), _feats(spark, "DEFPS"), 4).orderBy("step").collect()
    assert [r["item"] for r in tr] == ["D", "E", "F", "S"]
    assert [round(r["entropy"], 9) for r in tr] == [0.673011667, 1.054920168, 1.33217904, 1.609437912]
    assert tr[0]["gain"] == tr[0]["entropy"]


@pytest.mark.parametrize("k", [0, 5])
def test_greedy_rejects_k(spark, k):
    with pytest.raises(ValueError):
        greedy_itemset(_five(spark), _feats(spark, "DEFPS"), k)


def test_greedy_on_empty_input_fails(spark):
    empty = spark.createDataFrame([], "tid long, items array<string>")
    with pytest.raises(ValueError):
        greedy_itemset(empty, _feats(spark, "DEFPS"), 2)


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_greedy_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [sorted(set(rnd.sample("abcdefghij", rnd.randint(0, 6)))) for _ in range(50)]
    feats = list("abcdefghijxy")  # x and y never occur
    tx = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "tid long, items array<string>")
    got = [(r["item"], r["entropy"]) for r in greedy_itemset(tx, _feats(spark, feats), 6).orderBy("step").collect()]
    want = brute_greedy(rows, feats, 6)
    assert [g[0] for g in got] == [w[0] for w in want]
    for (_, a), (_, b) in zip(got, want):
        assert a == pytest.approx(b, abs=1e-12)


def test_identical_rows_pick_sorted_features(spark):
    tx = spark.createDataFrame([(i, ["b", "c"]) for i in range(4)], "tid long, items array<string>")
    tr = greedy_itemset(tx, _feats(spark, "dcba"), 3).orderBy("step").collect()
    assert [r["item"] for r in tr] == ["a", "b", "c"]
    assert all(r["entropy"] == 0 for r in tr)


def test_grouped_equals_each_group_alone(spark):
    rnd = random.Random(5)
    data = [(i, sorted(set(rnd.sample("abcdefg", rnd.randint(0, 4)))), rnd.choice(["x", "y", None]))
            for i in range(90)]
    tx = spark.createDataFrame(data, "tid long, items array<string>, g string")
    feats = _feats(spark, "abcdefg")
    grouped = greedy_itemset_by_group(tx, feats, 3, ["g"]).collect()
    for key in ["x", "y", None]:
        sub = tx.where(F.col("g").eqNullSafe(F.lit(key)))
        alone = [(r["item"], r["entropy"]) for r in greedy_itemset(sub, feats, 3).orderBy("step").collect()]
        mine = sorted([(r["step"], r["item"], r["entropy"]) for r in grouped if r["g"] == key])
        assert [m[1] for m in mine] == [a[0] for a in alone]
        for m, a in zip(mine, alone):
            assert m[2] == pytest.approx(a[1], abs=1e-12)


def test_partitioned_two_splits_agree(spark):
    res = single_problem(_five(spark), _feats(spark, "DEFPS"), 2, "split_id", None).result().collect()
    assert [list(r["itemset"]) for r in res] == [["D", "E"]]
    assert res[0]["entropy"] == pytest.approx(1.054920168, abs=1e-9)
    assert res[0]["recounted"] is False


def test_partitioned_one_split_is_greedy(spark):
    rnd = random.Random(8)
    rows = [(i, sorted(set(rnd.sample("abcdefgh", rnd.randint(0, 5))))) for i in range(70)]
    tx = spark.createDataFrame(rows, "tid long, items array<string>")
    feats = _feats(spark, "abcdefgh")
    one = single_problem(tx, feats, 4, "tid", 1).result().first()
    trace = greedy_itemset(tx, feats, 4).orderBy("step").collect()
    assert list(one["itemset"]) == sorted(r["item"] for r in trace)
    assert one["entropy"] == pytest.approx(trace[-1]["entropy"], abs=1e-12)


def test_partitioned_ignores_physical_layout_and_duplicates(spark):
    rnd = random.Random(9)
    rows = [(i, sorted(set(rnd.sample("abcdefgh", rnd.randint(0, 5))))) for i in range(80)]
    tx = spark.createDataFrame(rows, "tid long, items array<string>")
    feats = _feats(spark, "abcdefgh")
    base = single_problem(tx, feats, 3, "tid", 2).result().first()
    shuffled = single_problem(tx.repartition(7), feats, 3, "tid", 2).result().first()
    doubled = single_problem(tx.unionByName(tx), feats, 3, "tid", 2).result().first()
    assert list(base["itemset"]) == list(shuffled["itemset"]) == list(doubled["itemset"])
    assert base["entropy"] == pytest.approx(doubled["entropy"], abs=1e-12)


def test_partitioned_exact_entropy_and_coverage(spark):
    rnd = random.Random(10)
    rows = [sorted(set(rnd.sample("abcdefgh", rnd.randint(0, 5)))) for _ in range(60)]
    tx = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "tid long, items array<string>")
    miner = single_problem(tx, _feats(spark, "abcdefgh"), 3, "tid", 2)
    res = miner.result().first()
    assert res["entropy"] == pytest.approx(brute_entropy(rows, res["itemset"]), abs=1e-12)
    hist = miner.merged_histogram()
    cov = {tuple(r["itemset"]): r for r in miner.coverage().collect()}
    sums = Counter()
    for r in hist.collect():
        sums[tuple(r["itemset"])] += r["n"]
    assert set(sums) == set(cov)
    for key, r in cov.items():
        assert r["covered"] == sums[key]
        assert r["complete"] == (sums[key] == 60)
        assert r["score"] >= 0
        if r["complete"]:
            assert r["score"] == pytest.approx(brute_entropy(rows, key), abs=1e-12)


def test_batch_of_problems_equals_single_runs(spark):
    rnd = random.Random(12)
    rows = [(i, sorted(set(rnd.sample("abcdefgh", rnd.randint(0, 5))))) for i in range(60)]
    tx = spark.createDataFrame(rows, "tid long, items array<string>")
    feats = _feats(spark, "abcdefgh")
    problems = spark.createDataFrame([(k, k, 2, 2) for k in (1, 2, 3)], "problem int, k int, ratio int, splits int")
    batch = {r["problem"]: r for r in PartitionedMiner(tx, feats, problems, "tid").result().collect()}
    for k in (1, 2, 3):
        alone = single_problem(tx, feats, k, "tid", 2).result().first()
        assert list(batch[k]["itemset"]) == list(alone["itemset"])
    assert batch[1]["recounted"] is False


def test_standard_corpus_check_values(spark):
    sc = standard_corpus(spark, data_folder("0.01"))
    tx = sc.transactions.persist()
    assert tx.count() == 998
    assert tx.select(F.sum(F.size("items"))).first()[0] == 154702
    feats = corpus_features(tx)
    trace = greedy_itemset(tx, feats, 5).orderBy("step").collect()
    assert [r["item"] for r in trace] == ["are", "ou", "st", "es", "anea"]
    assert [round(r["entropy"], 6) for r in trace] == [0.674525, 1.305635, 1.865821, 2.393244, 2.834572]
    miner = single_problem(tx, feats, 3, "tid", 2)
    prefixes = {}
    for r in miner.prefixes().collect():
        prefixes.setdefault(r["split_id"], []).append((r["step"], r["item"]))
    assert sorted(tuple(i for _, i in sorted(v)) for v in prefixes.values()) == [("are", "ou"), ("es", "ou")]
    complete = [r for r in miner.coverage().where("complete").collect()]
    assert [list(r["itemset"]) for r in complete] == [["are", "es", "ou"]]
    assert round(complete[0]["score"], 6) == 1.858808
    res = miner.result().first()
    assert list(res["itemset"]) == ["es", "ou", "st"] and round(res["entropy"], 6) == 1.919307
    assert math.isclose(math.fsum([1]), 1)


def test_a_greedy_trace_takes_few_jobs(spark):
    rows = spark.createDataFrame([(i, [w for j, w in enumerate("abcdef") if i >> j & 1]) for i in range(40)], "tid long, items array<string>").cache()
    rows.count()
    spark.sparkContext.setJobGroup("few-jobs", "")
    greedy_itemset(rows, _feats(spark, "abcdef"), 5).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("few-jobs")
    spark.sparkContext.setJobGroup("", "")
    assert 0 < len(jobs) < 30
