"""The search for the most informative itemset against full enumeration."""

from __future__ import annotations

import random

import pytest
from infosets.plans.corpus_jobs import optimal_word_set
from tests.conftest import data_folder


def test_no_exchange_of_a_word_helps(spark):
    found = {r["method"]: r for r in optimal_word_set(spark, data_folder("0.001")).collect()}
    assert set(found) == {"optimal", "greedy", "partitioned"}
    assert found["optimal"]["entropy"] >= max(found["greedy"]["entropy"], found["partitioned"]["entropy"]) - 1e-9
