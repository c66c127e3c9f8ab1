"""The batched request runner answers like single runs of the miners."""

from __future__ import annotations

import pytest

from infosets.operators.greedy import greedy_itemset
from infosets.operators.partitioned import single_problem
from infosets.plans import request_jobs
from infosets.plans.baskets import dataset_input
from infosets.session import table
from tests.conftest import data_folder


def test_runner_matches_single_runs(spark):
    folder = data_folder("0.001")
    results = {r["request_id"]: r for r in request_jobs.run_mining_requests(spark, folder).collect()}
    requests = {r["request_id"]: r for r in table(spark, folder, "mining_requests").collect()}
    invalid = {r["request_id"] for r in request_jobs.validate_mining_requests(spark, folder).collect()}
    assert set(results) == set(requests)
    for rid in invalid:
        assert results[rid]["status"] == "invalid" and results[rid]["itemset"] is None
    valid = sorted(set(requests) - invalid)
    greedy = [rid for rid in valid if requests[rid]["algorithm"] == 1][:2]
    partitioned = [rid for rid in valid if requests[rid]["algorithm"] == 2][:2]
    for rid in greedy + partitioned:
        req = requests[rid]
        tx, feats = dataset_input(spark, folder, req["dataset"])
        if req["algorithm"] == 1:
            trace = greedy_itemset(tx, feats, req["k"]).orderBy("step").collect()
            want = (sorted(r["item"] for r in trace), trace[-1]["entropy"])
        else:
            splits = req["splits"] if req["splits"] is not None else 2
            res = single_problem(tx, feats, req["k"], "line_no", splits, req["ratio"]).result().first()
            want = (list(res["itemset"]), res["entropy"])
        got = results[rid]
        assert got["status"] == "ok"
        assert list(got["itemset"]) == want[0]
        assert got["entropy"] == pytest.approx(want[1], abs=1e-12)
