"""Text normalization, tokenization, word lists and the cleaning job on small invented inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from infosets.functions.text import normalize_text_expr, split_items_expr
from infosets.operators import corpus
from infosets.sources.lines import feature_list, word_list

DOCS = [  # invented documents
    (1, "The well-known River & the city.\nRiver 42"),
    (2, ""),
    (3, "the THE unknown"),
    (4, "Café  bridge"),
    (5, "river\tcity bridge"),
    (6, None),
]
DICTIONARY = ["the", "river", "city", "wellknown", "caf", "42", "bridge"]


def _docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string")


def _words(spark, words):
    return spark.createDataFrame([(w,) for w in words], "item string")


def _clean(spark, min_items=1):
    tokens = corpus.tokenize(corpus.normalize_text(_docs(spark)))
    kept = corpus.drop_stop_words(corpus.keep_dictionary_words(tokens, _words(spark, DICTIONARY)),
                                  _words(spark, ["the"]))
    return corpus.filter_min_items(corpus.to_transactions(kept), min_items)


def test_normalize_keeps_quirks(spark):
    df = spark.createDataFrame([("  A-b\tC\n\n\nd  é  ",), (None,), ("x\r\ny",)], "t string")
    out = [r[0] for r in df.select(normalize_text_expr(F.col("t"))).collect()]
    assert out == ["ab\tc d", "", "x\r y"]


def test_normalize_keeps_letters_digits_and_whitespace_only(spark):
    every = "".join(map(chr, range(256))) + "\u2003\u212a\uffff\U0001f600\U0010ffff"
    kept = [c for c in every if c.isascii() and (c.isalnum() or c in " \t\n\x0b\f\r")]
    df = spark.createDataFrame([("".join(f"a{c}b" for c in every),)], "t string")
    (out,) = df.select(normalize_text_expr(F.col("t"))).first()
    assert out == "".join(f"a{c if c in kept else ''}b" for c in every).replace("\n", " ").lower()


def test_normalize_is_idempotent(spark):
    df = _docs(spark).select(normalize_text_expr(F.col("text")).alias("t"))
    again = df.select(normalize_text_expr(F.col("t")).alias("u"))
    assert [r[0] for r in df.collect()] == [r[0] for r in again.collect()]


def test_tokens_keep_positions_and_tabs(spark):
    tokens = corpus.tokenize(corpus.normalize_text(_docs(spark)))
    five = [(r["pos"], r["item"]) for r in tokens.where("doc_id = 5").orderBy("pos").collect()]
    assert five == [(0, "river\tcity"), (1, "bridge")]
    assert tokens.where("doc_id in (2, 6)").count() == 0


def test_cleaning_fixture(spark):
    tx = {r["tid"]: list(r["items"]) for r in _clean(spark).collect()}
    assert tx == {1: ["wellknown", "river", "city", "42"], 4: ["caf", "bridge"], 5: ["bridge"]}


def test_min_items_and_vocabulary(spark):
    tx = _clean(spark)
    vocab = {r["item"]: r["feature_idx"] for r in corpus.build_vocabulary(tx).collect()}
    assert vocab == {"wellknown": 0, "river": 1, "city": 2, "42": 3, "caf": 4, "bridge": 5}
    three = _clean(spark, min_items=3)
    assert [r["tid"] for r in three.collect()] == [1]
    bits = {r["tid"]: r["bits"] for r in corpus.binary_strings(tx, corpus.build_vocabulary(tx), ["tid"]).collect()}
    assert bits == {1: "111100", 4: "000011", 5: "000001"}


def test_transaction_lines(spark):
    df = spark.createDataFrame([("a b a",), ("",), (" b  c ",), ("B b",)], "line string")
    assert [list(r[0]) for r in df.select(split_items_expr(F.col("line"))).collect()] == \
        [["a", "b"], [], ["b", "c"], ["B", "b"]]


def test_word_and_feature_lists(spark):
    lines = spark.createDataFrame([(1, "word"), (2, "Word"), (3, "word "), (4, "  "), (5, ""), (6, "word")],
                                  "line_no long, word string")
    assert sorted(r[0] for r in word_list(lines).collect()) == ["Word", "word", "word "]
    fl = feature_list(lines.withColumnRenamed("word", "item"))
    assert {r["item"]: r["feature_idx"] for r in fl.collect()} == {"word": 0, "Word": 1, "word ": 2}


def test_append_vocabulary_keeps_old_indices(spark):
    tx = _clean(spark)
    first = corpus.build_vocabulary(tx.where("tid < 4"))
    appended = corpus.append_vocabulary(first, tx.where("tid >= 4"))
    full = corpus.build_vocabulary(tx)
    assert sorted(appended.collect()) == sorted(full.collect())


def test_encode_and_unknown(spark):
    tx = spark.createDataFrame([(1, ["a", "z"]), (2, []), (3, ["b", "a"])], "tid long, items array<string>")
    feats = spark.createDataFrame([("b", 0), ("a", 1)], "item string, feature_idx long")
    enc = {r["tid"]: list(r["idx"]) for r in corpus.encode_multi_hot(tx, feats, ["tid"]).collect()}
    assert enc == {1: [1], 2: [], 3: [0, 1]}
    assert [tuple(r) for r in corpus.unknown_items(tx, feats).collect()] == [("z", 1)]


def test_tokens_are_not_moved_between_tasks(spark, capsys):
    from infosets.operators import corpus
    from infosets.plans.standard import build_standard_corpus

    docs = spark.createDataFrame([(1, "a b a", "x"), (2, "b c", None), (3, None, "x")], "doc_id long, text string, lang string")
    built = build_standard_corpus(docs, stop_words=1)
    assert sorted((r["tid"], r["items"]) for r in built.transactions.collect()) == [(1, ["a"]), (2, ["c"])]
    capsys.readouterr()
    corpus.document_frequency(built.tokens).explain()
    corpus.to_transactions(built.tokens).explain()
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    # Only the counts of words meet; what belongs to a document is already together.
    assert [plan.split("InMemoryTableScan")[0].count("Exchange") for plan in plans] == [1, 0]


def test_rows_of_one_document_are_cleaned_together(spark):
    from infosets.plans.standard import build_standard_corpus

    docs = spark.createDataFrame([(1, "b a", "x"), (1, "b c", "x"), (2, "a", None)], "doc_id long, text string, lang string")
    built = build_standard_corpus(docs, stop_words=0)
    assert sorted((r["tid"], r["items"]) for r in built.transactions.collect()) == [(1, ["b", "a", "c"]), (2, ["a"])]


def test_dump_documents_are_cleaned_where_they_are_read(spark, capsys):
    from infosets.plans.wiki import clean_documents

    docs = spark.createDataFrame([(1, "b a, B c"), (2, "c"), (3, "x")], "rev_id long, text string")
    words = spark.createDataFrame([("a",), ("b",), ("c",)], "item string")
    tx = clean_documents(docs, words, words.where("item = 'c'"), keep=[])
    assert [(r["tid"], r["items"]) for r in tx.collect()] == [(1, ["b", "a"])]
    capsys.readouterr()
    tx.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_items_of_texts_are_those_of_normalized_texts(spark):
    every = "".join(f"a{chr(c)}B {chr(c)} " for c in range(256)) + "K \U0001f600x"
    texts = [*(text for _, text in DOCS), every, "\t x\n\ny\r ", "  "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    tokens = corpus.tokenize(corpus.normalize_text(docs))
    expected = {r["tid"]: r["items"] for r in corpus.to_transactions(tokens).collect()}
    words = frozenset(item for items in expected.values() for item in items)
    got = corpus.items_of_texts(docs, words).collect()
    assert {r["doc_id"]: r["items"] for r in got} == {i: expected.get(i, []) for i in range(len(texts))}


def test_first_appearance_follows_the_order_columns(spark):
    rows = [("b", 1, ["x", "y"]), ("a", 2, ["y", "z", "x"]), ("a", 1, []), ("a", None, ["w", "z"])]
    tx = spark.createDataFrame(rows, "shard string, n long, items array<string>").coalesce(1)
    first = {r["item"]: tuple(r["first"]) for r in corpus.item_first_appearance(tx, ["shard", "n"]).collect()}
    assert first == {"w": ("a", None, 0), "z": ("a", None, 1), "y": ("a", 2, 0), "x": ("a", 2, 2)}


def test_documents_are_counted_without_keeping_normalized_texts(spark):
    from infosets.plans.standard import build_standard_corpus

    frequency = corpus.text_frequency(_docs(spark))
    expected = corpus.document_frequency(corpus.tokenize(corpus.normalize_text(_docs(spark))))
    assert sorted(map(tuple, frequency.collect())) == sorted(map(tuple, expected.collect()))
    built = build_standard_corpus(_docs(spark).selectExpr("*", "'x' as lang"), stop_words=1)
    stored = built.transactions._jdf.queryExecution().withCachedData().toString()
    assert "InMemoryRelation" in stored and "regexp_replace" not in stored


def test_binary_strings_are_made_in_row_order_without_moving_rows(spark, capsys):
    tx = spark.createDataFrame([(2, ["c", "z", "a"]), (1, []), (3, ["b"])], "tid long, items array<string>").coalesce(1)
    feats = spark.createDataFrame([("b", 1), ("a", 0), ("c", 2), ("d", 3)], "item string, feature_idx long")
    bits = corpus.binary_strings(tx, feats, ["tid"])
    assert [tuple(r) for r in bits.collect()] == [(2, "1010"), (1, "0000"), (3, "0100")]
    capsys.readouterr()
    bits.explain()
    assert "Exchange" not in capsys.readouterr().out
