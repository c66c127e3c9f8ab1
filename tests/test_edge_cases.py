"""Valid but unusual input: XML spellings, shard names, word lists and itemsets of more than 62 items."""

import math
import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from infosets.functions.entropy import mask_to_items, pattern_mask
from infosets.functions.text import is_token_shaped_expr
from infosets.operators.greedy import greedy_itemset
from infosets.plans.wiki import ShardedCleaner
from infosets.sources import xml_dump

RECORDS = "page_id bigint, shard string, byte_offset bigint, ingested_at timestamp, xml string"


def _revision(text, time="2026-01-01T00:00:00Z"):
    return f"<revision><id>1</id><timestamp>{time}</timestamp>{text}</revision>"


def _parsed(spark, xml):
    rows = spark.createDataFrame([(i, "s", i, None, x) for i, x in enumerate(xml)], RECORDS)
    return xml_dump.parse_page_records(rows)


def test_well_formed_pages_are_kept(spark):
    good = ["\n<page><id>1</id></page>\r\n", "<page/>", "<page><ns>main</ns><id>1</id></page>",
            "<?xml version='1.0'?><!-- a --><page><id>1</id></page ><!-- b -->"]
    bad = ["<page/><page/>", "<page><id>1</id></page><page><id>2</id></page>", "<page></page><other/>", "a<page/>",
           "<pages/>", "<other/>", "<page><id>1</page>", "<page>", "", None]
    reasons = {r.page_id: r.bad_reason for r in _parsed(spark, good + bad).collect()}
    assert [reasons[i] for i in range(len(good + bad))] == [None] * len(good) + ["malformed"] * (len(bad) - 1) + ["null"]


def test_texts_are_read_whole(spark):
    texts = {"<text> </text>": " ", "<text>a<!-- c -->b</text>": "ab", "<text x='1'>\n a &lt;b&gt;\n</text>": "\n a <b>\n",
             "<text><![CDATA[<!-- x --> <text>]]></text>": "<!-- x --> <text>", "<text/>": None, "<text></text>": None, "": None}
    rows = xml_dump.revisions(_parsed(spark, [f"<page>{_revision(t)}</page>" for t in texts])).collect()
    assert [r.text for r in sorted(rows, key=lambda r: r.byte_offset)] == list(texts.values())


def test_unreadable_time_is_null(spark):
    assert xml_dump.revisions(_parsed(spark, [f"<page>{_revision('<text>a</text>', 'soon')}</page>"])).first().rev_ts is None


def test_numeric_shard_names_stay_as_they_are(spark):
    page = "<page><id>1</id><revision><id>{0}</id><text>{1}</text></revision></page>"
    records = spark.createDataFrame([(1, "001", 0, None, page.format(1, "a b")), (2, "002", 0, None, page.format(2, "b c"))], RECORDS)
    words = spark.createDataFrame([("a",), ("b",), ("c",)], "item string")
    cleaner = ShardedCleaner(records, words, words.where("false"), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    cleaner.run()
    assert sorted((r.tid, r["items"]) for r in cleaner.transactions().collect()) == [(1, ["a", "b"]), (2, ["b", "c"])]
    assert {r["item"]: r.feature_idx for r in cleaner.vocabulary().collect()} == {"a": 0, "b": 1, "c": 2}
    assert sorted(r.value for r in cleaner.transaction_lines().collect()) == ["a b", "b c"]


def test_word_with_line_feed_matches_no_token(spark):
    words = spark.createDataFrame([("word",), ("word\n",)], "item string")
    assert [r[0] for r in words.select(is_token_shaped_expr(words["item"])).collect()] == [True, False]


def test_patterns_of_more_than_62_items(spark):
    items = [f"i{n:02}" for n in range(70)]
    held = [items[0], items[61], items[62], items[69]]
    row = spark.createDataFrame([(held, items)], "items array<string>, itemset array<string>")
    masks = row.select(pattern_mask(F.col("items"), items).alias("bound"), pattern_mask(F.col("items"), F.col("itemset")).alias("joined"),
                       "itemset")
    found = masks.select("bound", "joined", mask_to_items(F.col("joined"), F.col("itemset")).alias("held")).first()
    assert found.bound == found.joined and found.held == held


def test_itemset_of_more_than_62_items(spark):
    rng = random.Random(5)
    items = [f"i{n:02}" for n in range(70)]
    rows = [[x for x in items if rng.random() < 0.02] for _ in range(60)]
    tx = spark.createDataFrame([(r,) for r in rows], "items array<string>")
    features = spark.createDataFrame([(x,) for x in items], "item string")
    k = 64

    def entropy(chosen):
        counts = Counter(frozenset(r) & frozenset(chosen) for r in rows)
        return -sum(c / len(rows) * math.log(c / len(rows)) for c in counts.values())

    chosen = []
    for _ in range(k):
        chosen.append(min((x for x in items if x not in chosen), key=lambda x: (-round(entropy([*chosen, x]), 9), x)))
    trace = greedy_itemset(tx, features, k).orderBy("step").collect()
    assert [r["item"] for r in trace] == chosen
    assert math.isclose(trace[-1].entropy, entropy(chosen), abs_tol=1e-9)
