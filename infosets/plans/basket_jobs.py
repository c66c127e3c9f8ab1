"""Jobs over transaction files (``basket_lines``) and feature-list files (``feature_lines``).

Every job takes ``(spark, folder)``: the folder holds the tables as
``<name>.parquet``.  Transactions: every line counts, blank ones too; items
are the line split on single spaces, empty pieces dropped, repeats collapsed,
case-sensitive.  A dataset's feature list: its non-blank lines in line order,
a repeated entry kept at its first line; ``feature_idx`` is the 0-based
position in what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.functions.text import is_blank_expr
from infosets.operators import corpus, entropy
from infosets.operators.greedy import greedy_itemset, greedy_itemset_by_group
from infosets.operators.partitioned import PartitionedMiner, single_problem
from infosets.plans.baskets import basket_features, basket_transactions, dataset_input
from infosets.session import table
from infosets.sources.lines import word_list

MAIN_DATASET = "corpus_07"


def first_features(features: DataFrame, n: int) -> list[str]:
    """The first ``n`` entries of a feature list, in index order (a bounded list)."""
    return [r["item"] for r in features.orderBy("feature_idx").limit(n).collect()]


# --------------------------------------------------------------------------------------------
# Sources and checks
# --------------------------------------------------------------------------------------------


def parse_basket_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One transaction per basket line: ``dataset, line_no, items``."""
    return basket_transactions(spark, folder)


def load_word_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-blank entries of the dictionary file, exactly as written: ``item``."""
    return word_list(table(spark, folder, "dict_lines"))


def encode_multi_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Every line as the ascending feature indices of its listed items: ``dataset, line_no, idx``."""
    tx = basket_transactions(spark, folder)
    feats = basket_features(spark, folder)
    return corpus.encode_multi_hot(tx, feats, ["line_no"], by=["dataset"])


def unknown_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of a dataset's lines missing from its feature list, with lines holding each."""
    tx = basket_transactions(spark, folder)
    return corpus.unknown_items(tx, basket_features(spark, folder), by=["dataset"])


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size figures per dataset: rows, empty rows, features, distinct items, pairs, rows per split."""
    tx = basket_transactions(spark, folder)
    feats = basket_features(spark, folder)
    return corpus.dataset_stats(tx, feats, ["dataset"], F.pmod(F.col("line_no"), F.lit(2)))


def feature_list_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Feature lines that are blank, repeat an earlier line, or name an item no line holds."""
    lines = table(spark, folder, "feature_lines").select("dataset", "line_no", "item")
    blank = is_blank_expr(F.col("item"))
    first = lines.where(~blank).groupBy("dataset", "item").agg(F.min("line_no").alias("_first"))
    used = basket_transactions(spark, folder).select("dataset", F.explode("items").alias("item")).distinct() \
        .withColumn("_used", F.lit(True))
    out = lines.join(first, ["dataset", "item"], "left").join(used, ["dataset", "item"], "left")
    issue = (F.when(blank, F.lit("blank"))
             .when(F.col("line_no") > F.col("_first"), F.lit("repeat"))
             .when(F.col("_used").isNull(), F.lit("unused")))
    return out.select("dataset", "line_no", "item", issue.alias("issue")).where(F.col("issue").isNotNull())


def ineffective_word_list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary and stop-word lines that can never equal a normalized token."""
    from infosets.functions.text import is_token_shaped_expr

    d = table(spark, folder, "dict_lines").select(F.lit("dict").alias("file"), "line_no", "word")
    s = table(spark, folder, "stop_lines").select(F.lit("stop").alias("file"), "line_no", "word")
    return d.unionByName(s).where(~is_token_shaped_expr(F.col("word")))


# --------------------------------------------------------------------------------------------
# Patterns and entropy on the main dataset
# --------------------------------------------------------------------------------------------


def item_entropies(spark: SparkSession, folder: str) -> DataFrame:
    """Line count and single-feature entropy of every listed feature of every dataset."""
    tx = basket_transactions(spark, folder)
    return entropy.item_entropies(tx, basket_features(spark, folder), by=["dataset"])


def pattern_of_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the main dataset projected onto its first three features: ``line_no, pattern``."""
    tx, feats = dataset_input(spark, folder, MAIN_DATASET)
    x = first_features(feats, 3)
    return entropy.project_patterns(tx, x).select("line_no", "pattern")


def candidate_extensions(spark: SparkSession, folder: str) -> DataFrame:
    """One-item extensions of the prefix made of the first two features: ``item, itemset``."""
    _, feats = dataset_input(spark, folder, MAIN_DATASET)
    return entropy.extend_candidates(feats, first_features(feats, 2))


def extension_contingency(spark: SparkSession, folder: str) -> DataFrame:
    """Contingency counts of every remaining feature against the first-two-feature prefix's patterns."""
    tx, feats = dataset_input(spark, folder, MAIN_DATASET)
    return entropy.extension_counts(tx, feats, first_features(feats, 2))


def _histogram_candidates(feats: DataFrame) -> list[list[str]]:
    a = first_features(feats, 4)
    return entropy.all_subsets(a, 2) + [sorted(a)]


def pattern_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Pattern counts of the 2-subsets of the first four features and of all four."""
    tx, feats = dataset_input(spark, folder, MAIN_DATASET)
    return entropy.pattern_histogram(tx, _histogram_candidates(feats))


def itemset_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Joint entropy of the same seven candidates: ``itemset, entropy``."""
    tx, feats = dataset_input(spark, folder, MAIN_DATASET)
    return entropy.joint_entropy(tx, _histogram_candidates(feats))


def rank_extensions(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best extensions of the first-two-feature prefix: ``rank, item, entropy, gain``."""
    tx, feats = dataset_input(spark, folder, MAIN_DATASET)
    return entropy.rank_extensions(tx, feats, first_features(feats, 2), top=20)


def subset_entropies(spark: SparkSession, folder: str) -> DataFrame:
    """Entropy of every non-empty proper subset of the first five features, from one histogram."""
    tx, feats = dataset_input(spark, folder, MAIN_DATASET)
    y = sorted(first_features(feats, 5))
    hist = entropy.pattern_histogram(tx, [y])
    return entropy.subset_entropies(hist, tx.count()).select("subset", "entropy")


def entropy_upper_bound(spark: SparkSession, folder: str) -> DataFrame:
    """Upper bounds of the 3-subsets of the first six features from exactly counted pairs and singles."""
    tx, feats = dataset_input(spark, folder, MAIN_DATASET)
    b = first_features(feats, 6)
    n = tx.count()
    counted = entropy.pattern_histogram(tx, entropy.all_subsets(b, 2))
    singles = entropy.item_entropies(tx, feats).select("item", "entropy")
    cands = spark.createDataFrame([(c,) for c in entropy.all_subsets(b, 3)], "itemset array<string>")
    return entropy.entropy_upper_bound(cands, counted, singles, n)


def pair_entropies(spark: SparkSession, folder: str) -> DataFrame:
    """Joint entropy of every unordered pair of listed features of dataset ``corpus_01``."""
    tx, feats = dataset_input(spark, folder, "corpus_01")
    return entropy.pair_entropies(tx, feats)


# --------------------------------------------------------------------------------------------
# Miners and their stages on the main dataset
# --------------------------------------------------------------------------------------------


def greedy_itemset_job(spark: SparkSession, folder: str, dataset: str = MAIN_DATASET, k: int = 10) -> DataFrame:
    """Greedy most informative k-itemset of one dataset, step by step: ``step, item, entropy, gain``.

    The lines are the dataset's transaction file and feature file, read as
    plain text lines without a header; k is checked (1 <= k < F) before mining.
    """
    tx, feats = dataset_input(spark, folder, dataset)
    return greedy_itemset(tx, feats, k)


def greedy_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy 3-itemset inside each of four splits (line_no mod 4) of the main dataset."""
    tx, feats = dataset_input(spark, folder, MAIN_DATASET)
    tx = tx.withColumn("split_id", F.pmod(F.col("line_no"), F.lit(4)).cast("int"))
    return greedy_itemset_by_group(tx, feats, 3, ["split_id"])


def _main_miner(spark: SparkSession, folder: str, k: int = 3, splits: int = 2, ratio: int | None = 2,
                dataset: str = MAIN_DATASET) -> PartitionedMiner:
    tx, feats = dataset_input(spark, folder, dataset)
    return single_problem(tx, feats, k, "line_no", splits, ratio)


def merge_split_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Merged one-item extensions of each split's prefix (k=3, two splits): ``itemset, pattern, n``."""
    return _main_miner(spark, folder).merged_histogram().drop("problem")


def candidate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage and partial score of every merged candidate: ``itemset, covered, complete, score``."""
    return _main_miner(spark, folder).coverage().drop("problem")


def shortlist_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The 6 best incomplete candidates and the best complete one: ``itemset, complete, score, rank``."""
    return _main_miner(spark, folder).shortlist().drop("problem")


def verify_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact recount of the shortlist and the chosen answer: ``itemset, complete, entropy, chosen``."""
    return _main_miner(spark, folder).verified().drop("problem")


def partitioned_itemset_job(spark: SparkSession, folder: str, dataset: str = MAIN_DATASET, k: int = 10,
                            splits: int = 2, ratio: int | None = 2) -> DataFrame:
    """Partitioned most informative k-itemset of one dataset: one row ``itemset, entropy``."""
    return _main_miner(spark, folder, k, splits, ratio, dataset).result().select("itemset", "entropy")


def partitioned_full_recount(spark: SparkSession, folder: str) -> DataFrame:
    """Partitioned 3-itemset of ``corpus_03`` recounting every incomplete candidate exactly."""
    return _main_miner(spark, folder, 3, 2, None, "corpus_03").result().select("itemset", "entropy")


# --------------------------------------------------------------------------------------------
# Batches of runs
# --------------------------------------------------------------------------------------------


def _all_datasets(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tx = basket_transactions(spark, folder)
    feats = basket_features(spark, folder)
    both = feats.select("dataset").distinct()
    return tx.join(F.broadcast(both), "dataset"), feats


def greedy_all_datasets(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Greedy 10-itemset of every dataset with both files, all datasets mined together."""
    tx, feats = _all_datasets(spark, folder)
    return greedy_itemset_by_group(tx, feats, k, ["dataset"], feature_by=["dataset"], on_invalid="skip")


def partitioned_k_sweep(spark: SparkSession, folder: str, dataset: str = MAIN_DATASET) -> DataFrame:
    """Partitioned answer for every k in 1..10 on one dataset: ``k, itemset, entropy, recounted``."""
    tx, feats = dataset_input(spark, folder, dataset)
    problems = spark.createDataFrame([(k, k, 2, 2) for k in range(1, 11)], "problem int, k int, ratio int, splits int")
    miner = PartitionedMiner(tx, feats, problems, "line_no")
    return miner.result().select(F.col("problem").cast("int").alias("k"), "itemset", "entropy", "recounted")


def partitioned_by_split_count(spark: SparkSession, folder: str, dataset: str = MAIN_DATASET) -> DataFrame:
    """Partitioned 4-itemset with 1, 2, 4 and 8 splits: ``splits, itemset, entropy``."""
    tx, feats = dataset_input(spark, folder, dataset)
    problems = spark.createDataFrame([(s, 4, 2, s) for s in (1, 2, 4, 8)], "problem int, k int, ratio int, splits int")
    miner = PartitionedMiner(tx, feats, problems, "line_no")
    return miner.result().select(F.col("problem").cast("int").alias("splits"), "itemset", "entropy")


def compare_miners(spark: SparkSession, folder: str, k_max: int = 5) -> DataFrame:
    """Greedy against partitioned (2 splits, ratio 2) on every dataset for k = 1..5."""
    tx, feats = _all_datasets(spark, folder)
    # A dataset of few features is compared up to the largest k it allows.
    ks = feats.groupBy("dataset").agg(F.least(F.lit(k_max), F.countDistinct("item") - 1).cast("int").alias("k"))
    greedy = greedy_itemset_by_group(tx, feats, ks, ["dataset"], feature_by=["dataset"], on_invalid="skip")
    chosen = greedy.groupBy("dataset").agg(F.sort_array(F.collect_list(F.struct("step", "item"))).alias("_s"))
    g = greedy.join(chosen, "dataset").select(
        "dataset", F.col("step").alias("k"), F.col("entropy").alias("greedy_entropy"),
        F.array_sort(F.slice(F.col("_s.item"), 1, F.col("step"))).alias("greedy_set"))
    problems = g.select(F.col("dataset").alias("p_dataset"), F.col("k").alias("p_k"), "dataset", "k",
                        F.lit(2).alias("ratio"), F.lit(2).alias("splits"))
    miner = PartitionedMiner(tx.join(F.broadcast(ks.select("dataset")), "dataset", "left_semi"), feats, problems, "line_no",
                             by=["dataset"], feature_by=["dataset"], keys=["p_dataset", "p_k"])
    p = miner.result().select(F.col("p_dataset").alias("dataset"), F.col("p_k").alias("k"),
                              F.col("entropy").alias("partitioned_entropy"), F.col("itemset").alias("p_set"))
    out = g.join(p, ["dataset", "k"])
    return out.select("dataset", F.col("k").cast("int"), "greedy_entropy", "partitioned_entropy",
                      (F.col("partitioned_entropy") - F.col("greedy_entropy")).alias("diff"),
                      (F.col("greedy_set") == F.array_sort("p_set")).alias("same_set"))
