"""Physical plans: built-in expressions only, partial aggregation, pushed-down filters and pruned scans."""

from __future__ import annotations

import contextlib
import io

from infosets.operators.entropy import gains_of, pattern_counts, pattern_totals
from infosets.plans import order_jobs
from infosets.plans.baskets import dataset_input
from tests.conftest import data_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_greedy_round_is_jvm_only_with_partial_aggregation(spark):
    tx, _ = dataset_input(spark, data_folder("0.01"), "corpus_07")
    counts = pattern_counts(tx, [], ["kabru", "ru"])
    plan = plan_of(gains_of(counts.where("item is not null"), pattern_totals(counts, []), [], broadcast_totals=True))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "partial_count" in plan
    assert "BroadcastHashJoin" in plan


def test_dataset_scan_is_pushed_down_and_pruned(spark):
    tx, _ = dataset_input(spark, data_folder("0.01"), "corpus_07")
    plan = plan_of(tx)
    assert "EqualTo(dataset,corpus_07)" in plan
    assert "ReadSchema: struct<dataset:string,line_no:bigint,line:string>" in plan


def test_order_scan_reads_two_columns(spark):
    plan = plan_of(order_jobs.brand_baskets(spark, data_folder("0.01")))
    assert "ReadSchema: struct<l_orderkey:bigint,l_partkey:bigint>" in plan
    assert not any(node in plan for node in PYTHON_NODES)
