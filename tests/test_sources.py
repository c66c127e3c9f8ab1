"""XML dump records, text writers, the shard cleaner, the results table and streaming."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from infosets.plans.wiki import ShardedCleaner, clean_wiki_corpus, cleaned_once
from infosets.sources import xml_dump
from infosets.sources.lines import read_transactions, write_feature_list, write_transactions
from infosets.sources.versioned import VersionedTable
from infosets.streaming.pages import PageStream

RECORD_SCHEMA = "page_id long, shard string, byte_offset long, ingested_at timestamp, xml string"


def _page(pid, revs, title="T", ns=0):
    body = "".join(f"<revision><id>{rid}</id><timestamp>{ts}</timestamp><contributor><username>u</username>"
                   f"</contributor>{text}</revision>" for rid, ts, text in revs)
    return f"<page><title>{title}</title><ns>{ns}</ns><id>{pid}</id>{body}</page>"


# Invented dump records: two revisions, an entity, empty and deleted texts, a truncated record,
# a null record and a re-delivered copy in a later shard.
RECORDS = [
    (1, "s_00.xml", 0, "2026-01-05 10:00:00",
     _page(1, [(101, "2026-01-05T09:00:00Z", '<text bytes="9">River &amp;quot;city&amp;quot; &#233;x</text>'),
               (102, "2026-01-05T09:30:00Z", "<text>river bridge</text>")])),
    (2, "s_00.xml", 100, "2026-01-05 11:00:00", _page(2, [(201, "2025-01-01T00:00:00Z", "<text></text>")])),
    (3, "s_00.xml", 200, "2026-01-05 12:00:00", _page(3, [(301, "2026-01-05T00:00:00Z", '<text deleted="deleted" />')])),
    (4, "s_01.xml", 0, "2026-01-06 10:00:00", "<page><title>broken</title><id>4</id><revision><id>401"),
    (5, "s_01.xml", 50, "2026-01-06 11:00:00", None),
    (1, "s_01.xml", 90, "2026-01-20 10:00:00",
     _page(1, [(102, "2026-01-05T09:30:00Z", "<text>river bridge</text>"),
               (103, "2026-01-19T00:00:00Z", "<text>  city   river </text>")])),
]


def _records(spark):
    rows = [(p, s, o, None if t is None else __import__("datetime").datetime.fromisoformat(t), x)
            for p, s, o, t, x in RECORDS]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _words(spark, words):
    return spark.createDataFrame([(w,) for w in words], "item string")


def test_parse_revisions_and_quarantine(spark):
    parsed = xml_dump.parse_page_records(_records(spark))
    bad = {(r["shard"], r["byte_offset"]): r["reason"] for r in xml_dump.quarantine(parsed).collect()}
    assert bad == {("s_01.xml", 0): "malformed", ("s_01.xml", 50): "null"}
    revs = xml_dump.first_copies(xml_dump.revisions(parsed), xml_dump.DOCUMENT_ORDER)
    docs = {r["rev_id"]: r for r in xml_dump.documents(revs).collect()}
    assert sorted(docs) == [101, 102, 103]
    assert docs[101]["text"] == 'River &quot;city&quot; éx'
    assert docs[102]["shard"] == "s_00.xml"
    assert docs[103]["text"] == "  city   river "
    assert docs[101]["contributor"] == "u"


def test_records_are_parsed_only_once(spark, capsys):
    parsed = xml_dump.parsed_once(_records(spark))
    xml_dump.revisions(parsed).explain()
    above_stored_rows = capsys.readouterr().out.split("InMemoryRelation")[0]
    assert "posexplode" in above_stored_rows and "from_xml" not in above_stored_rows
    parsed.unpersist()


def test_white_space_and_comments_around_a_record(spark):
    page = _page(1, [(11, "2026-01-05T09:00:00Z", "<text> a </text>")])
    made_up = [f" \t\x0b\f\r\n{page}\n ", f"<!-- c -->\n{page}<?p?> ", f"\u00a0{page}"]
    records = spark.createDataFrame([(1, "s", i, None, xml) for i, xml in enumerate(made_up)], RECORD_SCHEMA)
    reasons = {r["byte_offset"]: r["bad_reason"] for r in xml_dump.parse_page_records(records).collect()}
    assert reasons == {0: None, 1: None, 2: "malformed"}


def test_clean_wiki_corpus_and_vocabulary(spark):
    wc = clean_wiki_corpus(_records(spark), _words(spark, ["river", "city", "bridge", "quotcityquot"]),
                           _words(spark, ["bridge"]))
    tx = {r["tid"]: list(r["items"]) for r in wc.transactions.collect()}
    assert tx == {101: ["river", "quotcityquot"], 102: ["river"], 103: ["city", "river"]}
    vocab = {r["item"]: r["feature_idx"] for r in wc.vocabulary().collect()}
    assert vocab == {"river": 0, "quotcityquot": 1, "city": 2}


def test_sharded_cleaner_resumes_without_duplicates(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    d, s = _words(spark, ["river", "city", "bridge"]), _words(spark, [])
    first = ShardedCleaner(_records(spark), d, s, out)
    first.run(["s_00.xml"])
    again = ShardedCleaner(_records(spark), d, s, out)  # a new run after a stop
    again.run()
    again.run()
    tx = sorted((r["tid"], list(r["items"])) for r in again.transactions().collect())
    assert tx == [(101, ["river"]), (102, ["river", "bridge"]), (103, ["city", "river"])]
    vocab = sorted((r["feature_idx"], r["item"]) for r in again.vocabulary().collect())
    assert vocab == [(0, "river"), (1, "bridge"), (2, "city")]
    assert sorted(r["value"] for r in again.feature_lines().collect()) == ["bridge", "city", "river"]
    assert again.transaction_lines().count() == 3


def test_text_round_trip_and_append(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tx = spark.createDataFrame([(1, ["a", "b"]), (2, ["c"]), (3, ["b", "a", "d"])], "tid long, items array<string>")
    write_transactions(tx, f"{out}/t", mode="overwrite")
    back = sorted(list(r["items"]) for r in read_transactions(spark, f"{out}/t").collect())
    assert back == [["a", "b"], ["b", "a", "d"], ["c"]]
    write_transactions(tx, f"{out}/t", mode="append")
    assert read_transactions(spark, f"{out}/t").count() == 6
    feats = spark.createDataFrame([("z", 2), ("x", 0), ("y", 1)], "item string, feature_idx long")
    write_feature_list(feats, f"{out}/f")
    assert [r[0] for r in spark.read.text(f"{out}/f").collect()] == ["x", "y", "z"]


def test_versioned_table_upserts(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "results")
    table = VersionedTable(spark, path, ["request_id"])
    table.upsert(spark.createDataFrame([(1, "ok"), (2, "invalid")], "request_id long, status string"))
    table.upsert(spark.createDataFrame([(2, "ok"), (3, "ok")], "request_id long, status string"))
    rows = sorted(tuple(r) for r in table.current().collect())
    assert rows == [(1, "ok"), (2, "ok"), (3, "ok")]


def test_page_stream_matches_batch_cleaning(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recs = _records(spark)
    for i, day in enumerate(["2026-01-05", "2026-01-06", "2026-01-20"]):
        recs.where(F.to_date("ingested_at") == day).coalesce(1).write.parquet(f"{base}/landing/p{i}")
    d, s = _words(spark, ["river", "city", "bridge"]), _words(spark, [])
    stream = PageStream(spark, d, s, f"{base}/out", trace_k=2)
    source = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{base}/landing/*/*.parquet")
    stream.run(source, f"{base}/ckpt")
    stream.run(spark.readStream.schema(RECORD_SCHEMA).parquet(f"{base}/landing/*/*.parquet"), f"{base}/ckpt")
    tx = sorted((r["tid"], list(r["items"])) for r in stream.transactions().collect())
    assert tx == [(101, ["river"]), (102, ["river", "bridge"]), (103, ["city", "river"])]
    df = {r["item"]: r["df"] for r in stream.item_document_frequency().collect()}
    assert df == {"river": 3, "city": 1, "bridge": 1}
    days = {str(r["day"]): (r["on_time"], r["late"]) for r in stream.revisions_per_day().collect()}
    assert days == {"2026-01-05": (3, 0), "2025-01-01": (0, 1), "2026-01-19": (1, 0)}
    assert stream.trace().count() == 2


def test_page_stream_without_dictionary_counts_revisions_only(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _records(spark).coalesce(1).write.parquet(f"{base}/landing")
    stream = PageStream(spark, None, None, f"{base}/out")
    stream.run(spark.readStream.schema(RECORD_SCHEMA).parquet(f"{base}/landing"), f"{base}/ckpt")
    days = {str(r["day"]): (r["on_time"], r["late"]) for r in stream.revisions_per_day().collect()}
    assert days == {"2026-01-05": (3, 0), "2025-01-01": (0, 1), "2026-01-19": (1, 0)}
    assert sorted(os.listdir(f"{base}/out")) == ["_commits", "quarantine", "seen"]


def test_clean_corpus_operator(spark):
    from infosets.operators.corpus import clean_corpus

    docs = spark.createDataFrame([(1, "A b, a"), (2, "b c"), (3, "z")], "doc_id long, text string")
    words = spark.createDataFrame([("a",), ("b",), ("c",)], "item string")
    stop = spark.createDataFrame([("c",)], "item string")
    tx, feats = clean_corpus(docs, words, stop)
    assert sorted((r["tid"], list(r["items"])) for r in tx.collect()) == [(1, ["a", "b"]), (2, ["b"])]
    assert sorted((r["feature_idx"], r["item"]) for r in feats.collect()) == [(0, "a"), (1, "b")]


def test_texts_are_cleaned_while_records_are_parsed(spark):
    rows = cleaned_once(_records(spark), _words(spark, ["river", "city", "bridge"]), _words(spark, ["bridge"]))
    assert "text" not in rows.columns  # what is kept for later steps holds items only
    revs = xml_dump.first_copies(xml_dump.good_revisions(rows), xml_dump.DOCUMENT_ORDER).collect()
    assert sorted((r["rev_id"], r["has_text"], r["items"]) for r in revs) == [
        (101, True, ["river"]), (102, True, ["river"]), (103, True, ["city", "river"]), (201, False, []), (301, False, [])]
    bad = {(r["shard"], r["byte_offset"], r["page_id"], r["reason"]) for r in xml_dump.quarantine(rows).collect()}
    assert bad == {("s_01.xml", 0, 4, "malformed"), ("s_01.xml", 50, 5, "null")}
    rows.unpersist()


def test_rows_of_a_shard_are_written_by_few_tasks(spark):
    # Invented records: 40 shards of four pages, spread over eight tasks.
    rows = [(i, f"s{i % 40:02d}", i, None, _page(i, [(i, "2026-01-05T09:00:00Z", "<text>river</text>")])) for i in range(160)]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    words = _words(spark, ["river"])
    cleaner = ShardedCleaner(spark.createDataFrame(rows, RECORD_SCHEMA).repartition(8), words, words.where("false"), out)
    cleaner.run()
    cleaner.run()
    assert cleaner.transactions().count() == 160 and len(cleaner.commits()) == 40
    for kind in ("revisions", "docs"):
        files = [f for _, _, names in os.walk(f"{out}/{kind}") for f in names if f.endswith(".parquet")]
        assert len(files) <= 40 + spark.sparkContext.defaultParallelism
