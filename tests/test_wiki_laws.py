"""The three ways of cleaning dump records agree on the shared test tables."""

from __future__ import annotations

import os
import tempfile

from infosets.plans import wiki
from infosets.session import table
from infosets.streaming.pages import PageStream
from tests.conftest import data_folder

SCHEMA = "page_id bigint, shard string, byte_offset bigint, ingested_at timestamp, xml string"


def test_shard_by_shard_equals_one_pass_and_stream(spark):
    folder = data_folder("0.01")
    d, s = wiki.word_lists(spark, folder)
    records = table(spark, folder, "page_xml")
    one_pass = wiki.clean_wiki_corpus(records, d, s)
    expected_tx = sorted((r["tid"], tuple(r["items"])) for r in one_pass.transactions.collect())
    expected_vocab = sorted((r["item"], r["feature_idx"]) for r in one_pass.vocabulary().collect())

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cleaner = wiki.ShardedCleaner(records, d, s, out)
    names = cleaner.shard_names()
    cleaner.run(names[:-1])
    cleaner.append_shard(names[-1])
    cleaner.append_shard(names[-1])
    assert sorted((r["tid"], tuple(r["items"])) for r in cleaner.transactions().collect()) == expected_tx
    vocab = sorted((r["item"], r["feature_idx"]) for r in cleaner.vocabulary().collect())
    assert vocab == expected_vocab
    assert sorted(i for _, i in vocab) == list(range(len(vocab)))

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, shard in enumerate(names):  # landing files, one per shard, in name order
        records.where(records.shard == shard).coalesce(1).write.parquet(os.path.join(base, "landing", f"p{i:03d}"))
    stream = PageStream(spark, d, s, os.path.join(base, "out"))
    source = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 3).parquet(f"{base}/landing/*/*.parquet")
    stream.run(source, os.path.join(base, "ckpt"))
    assert sorted((r["tid"], tuple(r["items"])) for r in stream.transactions().collect()) == expected_tx
    items = sorted(r["item"] for r in stream.vocabulary().collect())
    assert items == sorted(i for i, _ in expected_vocab)
