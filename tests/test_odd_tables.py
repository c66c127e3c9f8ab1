"""Jobs on the small copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from infosets.plans import basket_jobs, corpus_jobs, order_jobs, request_jobs


def _odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_null_text_documents_are_empty(spark):
    norm = corpus_jobs.normalize_text(spark, _odd())
    assert norm.where(F.col("text").isNull()).count() == 0
    assert norm.count() == spark.read.parquet(f"{_odd()}/documents.parquet").count()


def test_brand_baskets_with_missing_parts(spark):
    bb = order_jobs.brand_baskets(spark, _odd())
    orders = spark.read.parquet(f"{_odd()}/lineitem.parquet").select("l_orderkey").distinct().count()
    assert bb.count() == orders
    assert bb.where(F.array_contains("items", F.lit(None).cast("string"))).count() == 0


def test_null_language_is_its_own_group(spark):
    out = corpus_jobs.greedy_by_language(spark, _odd())
    groups = {r["lang"] for r in out.select("lang").distinct().collect()}
    assert None in groups
    assert out.groupBy("lang").count().where("count != 3").count() == 0


def test_requests_validation(spark):
    checked = {r["request_id"]: r["reason"] for r in request_jobs.validate_mining_requests(spark, _odd()).collect()}
    assert set(checked.values()) <= {"bad_algorithm", "unknown_dataset", "missing_k", "k_out_of_range",
                                     "bad_splits", "bad_ratio"}
    assert all(isinstance(k, int) for k in checked)


def test_basket_parsing_on_odd_lines(spark):
    tx = basket_jobs.parse_basket_lines(spark, _odd())
    lines = spark.read.parquet(f"{_odd()}/basket_lines.parquet")
    assert tx.count() == lines.count()
    assert tx.where(F.exists("items", lambda x: x == "")).count() == 0
