"""Patterns and entropy: projections, histograms, joint entropies and bounds.

The pattern of a row on an itemset X is the set of members of X the row holds
(the empty set included).  H(X) = -sum over patterns of (n/N) ln(n/N), in
nats.  Inside the operators a pattern is a bitmask over the members of X (an
array of longs, so X may have any size); it is turned back into a sorted array only for output.

The workhorse is ``pattern_counts``: for every group of rows and its prefix X
it counts, in one scan with map-side partial aggregation, how many rows hold
each pattern of X and how many of those also hold each other item.  With
c = rows with pattern p and c1 = those that also hold f,

    H(X with f) = H(X) + (1/N) * sum over patterns with c1 > 0 of
                  [g(c) - g(c1) - g(c - c1)]          with g(x) = x ln x,

so items that never meet a pattern add nothing and no dense F x 2^|X| table
is built.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from infosets.functions.entropy import (
    WORD_BITS,
    binary_entropy,
    bit,
    entropy_term,
    mask_to_items,
    pattern_mask,
    xlogx,
)
from infosets.operators.indexing import ordered_index
from infosets.session import cut_lineage

# Up to this many candidates are part of the plan; more are a table that is joined with the rows.
LITERAL_CANDIDATES_MAX = 256
# Pattern totals are sent to all tasks up to this many rows.
PATTERNS_BROADCAST_MAX = 1_000_000


def string_array(values: Sequence[str]) -> Column:
    """A literal ``array<string>`` (typed even when empty)."""
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _prefix_column(prefix: Sequence[str] | str) -> tuple[Column, Column]:
    """(prefix array column, bitmask column) for a literal list or a column name."""
    if isinstance(prefix, str):
        col = F.col(prefix)
        return col, pattern_mask(F.col("items"), col)
    return string_array(list(prefix)), pattern_mask(F.col("items"), list(prefix))


def pattern_counts(rows: DataFrame, keys: list[str], prefix: Sequence[str] | str) -> DataFrame:
    """Counts of (keys, pattern, item) in one scan.

    ``rows`` holds ``items`` and the ``keys`` columns; ``prefix`` is a literal
    list or the name of an array column on ``rows``.  Rows with a null
    ``item`` are pattern totals (every row adds one); the others count the
    rows with that pattern that hold the item, for items outside the prefix.
    """
    pfx, mask = _prefix_column(prefix)
    rest = F.filter(F.col("items"), lambda x: ~F.array_contains(pfx, x))
    sentinel = F.array(F.lit(None).cast("string"))
    # The pattern is found before the items become rows of their own, once for each row instead of once for each item.
    found = rows.select(*keys, mask.alias("pattern"), F.concat(sentinel, rest).alias("_items"))
    exploded = found.select(*keys, "pattern", F.explode("_items").alias("item"))
    return exploded.groupBy(*keys, "pattern", "item").agg(F.count(F.lit(1)).alias("n"))


def pattern_totals(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, pattern, c): rows per pattern, from ``pattern_counts`` output."""
    return counts.where(F.col("item").isNull()).select(*keys, "pattern", F.col("n").alias("c"))


def extension_gains(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, item, gsum): sum over patterns of g(c) - g(c1) - g(c - c1), from ``pattern_counts`` output."""
    return gains_of(counts.where(F.col("item").isNotNull()), pattern_totals(counts, keys), keys)


def gains_of(counts: DataFrame, totals: DataFrame, keys: list[str], broadcast_totals: bool = False) -> DataFrame:
    """(keys, item, gsum) from the counts ``n`` of items within patterns and the ``c`` rows of each pattern.

    ``broadcast_totals`` may be set by a caller that knows the number of
    pattern totals is small (at most groups x 2^|X|).
    """
    joined = counts.join(F.broadcast(totals) if broadcast_totals else totals, keys + ["pattern"])
    term = xlogx(F.col("c")) - xlogx(F.col("n")) - xlogx(F.col("c") - F.col("n"))
    return joined.groupBy(*keys, "item").agg(F.sum(term).alias("gsum"))


def prefix_entropy(counts: DataFrame, keys: list[str], n_col: Column | None = None) -> DataFrame:
    """(keys, n_rows, g_total, entropy) of the prefix itself, from its pattern totals."""
    tot = pattern_totals(counts, keys)
    agg = tot.groupBy(*keys).agg(F.sum("c").alias("n_rows"), F.sum(xlogx(F.col("c"))).alias("g_total"))
    return agg.withColumn("entropy", F.log(F.col("n_rows").cast("double")) - F.col("g_total") / F.col("n_rows"))


# --------------------------------------------------------------------------------------------
# Operators on one explicit itemset
# --------------------------------------------------------------------------------------------


def project_patterns(tx: DataFrame, itemset: Sequence[str]) -> DataFrame:
    """Add ``pattern``: T intersect X for every row, sorted ascending, empty included."""
    return tx.withColumn("pattern", F.array_sort(F.array_intersect(F.col("items"), string_array(list(itemset)))))


def extend_candidates(features: DataFrame, prefix: Sequence[str]) -> DataFrame:
    """(item, itemset): X with f, sorted ascending, for every feature f outside X."""
    pfx = string_array(list(prefix))
    rest = features.where(~F.array_contains(pfx, F.col("item")))
    return rest.select("item", F.array_sort(F.concat(pfx, F.array(F.col("item")))).alias("itemset"))


def extension_counts(tx: DataFrame, features: DataFrame, prefix: Sequence[str]) -> DataFrame:
    """Contingency table of every remaining feature against each occurring pattern of X.

    One row per (f, p) for f outside X and p a pattern of X held by at least
    one row: ``item, pattern, n_with, n_without``.  One scan counts presence;
    absence is the pattern total minus presence.  The occurring patterns, at most one for
    each row however long the prefix, are numbered, and every feature takes each number.
    """
    prefix = list(prefix)
    counts = cut_lineage(pattern_counts(tx, [], prefix))
    totals = ordered_index(pattern_totals(counts, []), ["pattern"], "p")
    last = (totals.agg(F.max("p")).first()[0])
    rest = features.select("item").where(~F.array_contains(string_array(prefix), F.col("item")))
    if last is None:
        rest, last = rest.limit(0), 0
    totals = F.broadcast(totals) if last < PATTERNS_BROADCAST_MAX else totals
    dense = rest.select("item", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))).alias("p")).join(totals, "p")
    c1 = counts.where(F.col("item").isNotNull()).select("item", "pattern", F.col("n").alias("n_with"))
    out = dense.join(c1, ["item", "pattern"], "left")
    n_with = F.coalesce(F.col("n_with"), F.lit(0)).cast("long")
    return out.select(
        "item",
        F.array_sort(mask_to_items(F.col("pattern"), string_array(prefix))).alias("pattern"),
        n_with.alias("n_with"),
        (F.col("c") - n_with).cast("long").alias("n_without"),
    )


def rank_extensions(tx: DataFrame, features: DataFrame, prefix: Sequence[str], top: int | None = 20) -> DataFrame:
    """Score H(X with f) for every feature f outside X and keep the best ``top``.

    Features that never occur score H(X).  Order: entropy rounded to 9
    decimals descending, then item ascending.  Returns ``rank, item, entropy,
    gain`` with gain = entropy - H(X).  ``top=None`` keeps every feature.
    """
    prefix = list(prefix)
    n = tx.count()
    if n == 0:
        raise ValueError("no transactions")
    counts = pattern_counts(tx, [], prefix)
    h_x = prefix_entropy(counts, []).first()["entropy"]
    gains = extension_gains(counts, [])
    rest = features.select("item").where(~F.array_contains(string_array(prefix), F.col("item")))
    scored = rest.join(gains, "item", "left").select(
        "item", (F.lit(h_x) + F.coalesce(F.col("gsum"), F.lit(0.0)) / F.lit(float(n))).alias("entropy"))
    order = [F.round("entropy", 9).desc(), F.col("item").asc()]
    if top is not None:
        scored = scored.orderBy(*order).limit(int(top))
        w = Window.orderBy(*order)  # at most ``top`` rows reach this window
        ranked = scored.withColumn("rank", F.row_number().over(w))
    else:
        ranked = ordered_index(scored, order, "_r").withColumn("rank", (F.col("_r") + 1)).drop("_r")
    return ranked.select(F.col("rank").cast("int"), "item", "entropy", (F.col("entropy") - F.lit(h_x)).alias("gain"))


# --------------------------------------------------------------------------------------------
# Many candidates at once
# --------------------------------------------------------------------------------------------


def _sorted_candidates(tx: DataFrame, candidates: DataFrame | Sequence[Sequence[str]]) -> DataFrame:
    """Distinct candidates, each sorted and without repeats: ``itemset``."""
    if not isinstance(candidates, DataFrame):
        candidates = tx.sparkSession.createDataFrame([(list(c),) for c in candidates], "itemset array<string>")
    return candidates.select(F.array_sort(F.array_distinct("itemset")).alias("itemset")).distinct()


def pattern_histogram(tx: DataFrame, candidates: DataFrame | Sequence[Sequence[str]]) -> DataFrame:
    """Exact pattern counts for any number of itemsets: ``itemset, pattern, n`` with n > 0.

    All candidates are counted in one scan; per itemset the counts sum to N.  A few candidates are part of the
    plan, so that a row yields their patterns at once.  Of more, an index from item to candidates meets the rows' items.
    """
    table = _sorted_candidates(tx, candidates)
    few = table.limit(LITERAL_CANDIDATES_MAX + 1).collect()
    if len(few) > LITERAL_CANDIDATES_MAX:
        return _indexed_histogram(tx, table)
    if not few:
        return tx.sparkSession.createDataFrame([], "itemset array<string>, pattern array<string>, n bigint")
    few = sorted(list(r["itemset"]) for r in few)
    masks = F.array(*[F.struct(F.lit(i).alias("cid"), pattern_mask(F.col("items"), c).alias("mask")) for i, c in enumerate(few)])
    counted = tx.select(F.explode(masks).alias("m")).groupBy("m.cid", "m.mask").agg(F.count(F.lit(1)).alias("n"))
    itemset = F.element_at(F.array(*[string_array(c) for c in few]), F.col("cid") + 1)
    return counted.select(itemset.alias("itemset"), mask_to_items(F.col("mask"), itemset).alias("pattern"), F.col("n").cast("long").alias("n"))


def _indexed_histogram(tx: DataFrame, table: DataFrame) -> DataFrame:
    """``pattern_histogram`` of a table of sorted candidates.

    Every item of a row finds the candidates that list it and adds its bit to the row's pattern on them.  Rows that hold
    no member of a candidate never meet it; they are what its other patterns leave of N.
    """
    cands = cut_lineage(table.withColumn("cid", F.monotonically_increasing_id()))
    words = (cands.agg(F.max(F.size("itemset"))).first()[0] - 1) // WORD_BITS + 1
    members = cands.select("cid", F.posexplode("itemset").alias("j", "item"))
    held = tx.select(F.monotonically_increasing_id().alias("rid"), F.array_distinct("items").alias("items")) \
        .select("rid", F.explode("items").alias("item"))
    parts = [F.sum(F.when(F.floor(F.col("j") / WORD_BITS) == w, bit(F.col("j") % WORD_BITS)).otherwise(F.lit(0).cast("long")))
             for w in range(words)]
    counted = cut_lineage(held.join(members, "item").groupBy("rid", "cid").agg(F.array(*parts).alias("mask"))
                          .groupBy("cid", "mask").agg(F.count(F.lit(1)).alias("n")))
    met = counted.groupBy("cid").agg(F.sum("n").alias("met"))
    rest = F.lit(tx.count()) - F.coalesce("met", F.lit(0))
    found = cands.join(counted, "cid").select("itemset", mask_to_items(F.col("mask"), F.col("itemset")).alias("pattern"), "n")
    empty = cands.join(met, "cid", "left").select("itemset", F.array().cast("array<string>").alias("pattern"), rest.alias("n"))
    return found.unionByName(empty.where("n > 0"))


def histogram_entropy(histogram: DataFrame, n_rows: int | Column, keys: list[str] | None = None) -> DataFrame:
    """(keys, entropy) from histogram cells ``n`` over ``n_rows`` rows."""
    keys = keys or ["itemset"]
    total = n_rows if isinstance(n_rows, Column) else F.lit(float(n_rows))
    return histogram.groupBy(*keys).agg((F.sum(entropy_term(F.col("n"), total)) + F.lit(0.0)).alias("entropy"))


def joint_entropy(tx: DataFrame, candidates: DataFrame | Sequence[Sequence[str]]) -> DataFrame:
    """H(X) in nats for each candidate: ``itemset, entropy``."""
    n = tx.count()
    if n == 0:
        raise ValueError("no transactions")
    return histogram_entropy(pattern_histogram(tx, candidates), n)


def item_counts(tx: DataFrame, features: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(by, item, n_with): rows holding each listed feature, zero for features that never occur."""
    by = list(by or [])
    present = tx.select(*by, F.explode("items").alias("item")).groupBy(*by, "item").agg(F.count(F.lit(1)).alias("n"))
    out = features.select(*by, "item").join(present, by + ["item"], "left")
    return out.select(*by, "item", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_with"))


def item_entropies(tx: DataFrame, features: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Single-feature entropy of every listed feature: ``by, item, n_with, entropy``.

    N is the number of rows of the feature's file (``by`` group), blank rows
    included; a feature that never occurs has entropy 0.
    """
    by = list(by or [])
    counts = item_counts(tx, features, by)
    if by:
        sizes = tx.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
        out = counts.join(sizes, by, "left")
        total = F.coalesce(F.col("_n"), F.lit(0))
    else:
        out, total = counts, F.lit(tx.count())
    ent = F.when(total > 0, binary_entropy(F.col("n_with"), total)).otherwise(F.lit(0.0)) + F.lit(0.0)
    return out.select(*by, "item", "n_with", ent.alias("entropy"))


# --------------------------------------------------------------------------------------------
# Marginals and bounds, from histograms alone
# --------------------------------------------------------------------------------------------


def _with_masks(histogram: DataFrame) -> DataFrame:
    """Histogram cells with the pattern as a bitmask over the (sorted) itemset."""
    bits = F.transform(F.col("itemset"), lambda x, j: F.when(F.array_contains(F.col("pattern"), x),
                                                             bit(j))
                       .otherwise(F.lit(0).cast("long")))
    return histogram.withColumn("mask", F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a + b))


def subset_marginals(histogram: DataFrame, include_full: bool = False) -> DataFrame:
    """Marginalize each itemset's histogram onto its non-empty subsets.

    Returns ``itemset, subset, pattern, n``: the counts of ``subset``'s
    patterns, summed from the cells of ``itemset`` without touching the data.
    Subsets are proper unless ``include_full``.  Each cell is expanded by
    2^k - 2 subset masks (k <= 20, checked by the caller's itemset size).
    """
    cells = _with_masks(histogram).withColumn("_k", F.size("itemset"))
    top = bit(F.col("_k")) - (F.lit(1) if include_full else F.lit(2))
    # ``sequence`` counts down when stop < start, so itemsets of one item are guarded.
    subs = F.when(top >= 1, F.sequence(F.lit(1).cast("long"), top)).otherwise(F.array().cast("array<bigint>"))
    expanded = cells.select("itemset", "mask", "n", F.explode(subs).alias("sub"))
    summed = expanded.groupBy("itemset", "sub", (F.col("mask").bitwiseAND(F.col("sub"))).alias("pmask")) \
        .agg(F.sum("n").alias("n"))
    subset = mask_to_items(F.array("sub"), F.col("itemset"))
    return summed.select("itemset", subset.alias("subset"), mask_to_items(F.array("pmask"), F.col("itemset")).alias("pattern"),
                         F.col("n").cast("long").alias("n"))


def subset_entropies(histogram: DataFrame, n_rows: int) -> DataFrame:
    """Entropy of every non-empty proper subset of each itemset, from its histogram.

    Returns ``itemset, subset, entropy``.
    """
    marg = subset_marginals(histogram)
    return histogram_entropy(marg, n_rows, ["itemset", "subset"])


def entropy_upper_bound(candidates: DataFrame, counted: DataFrame, singles: DataFrame, n_rows: int) -> DataFrame:
    """Upper bound of each candidate's entropy, without counting the candidate.

    ``counted`` holds exact histograms (``itemset, pattern, n``) of some
    itemsets Y; ``singles`` holds ``item, entropy`` for every feature.  By
    subadditivity, H(X) <= H(X & Y) + sum of H({f}) over f in X - Y, and
    H(X) <= sum of H({f}) over X.  The bound is the least of these.  H(X & Y)
    is a marginal of Y's histogram.  Candidates and counted itemsets meet
    through an equi-join on the exact overlap, never a cross product.
    """
    marg = histogram_entropy(subset_marginals(counted, include_full=True), n_rows, ["itemset", "subset"]) \
        .withColumnRenamed("itemset", "y")
    cand = candidates.select(F.array_sort("itemset").alias("itemset")).distinct()
    single_sum = cand.select("itemset", F.explode("itemset").alias("item")).join(singles.select("item", "entropy"), "item", "left") \
        .groupBy("itemset").agg(F.sum(F.coalesce("entropy", F.lit(0.0))).alias("sum_single"))
    # Non-empty subsets S of each candidate; S must be exactly X & Y for the bound term.
    k = F.size("itemset")
    subs = cand.select("itemset", F.explode(F.sequence(F.lit(1).cast("long"),
                                                        bit(k) - 1)).alias("sub"))
    subs = subs.select("itemset", mask_to_items(F.array("sub"), F.col("itemset")).alias("subset"))
    terms = subs.join(marg, "subset").where(~F.arrays_overlap(F.array_except(F.col("y"), F.col("subset")), F.col("itemset")))
    subset_single = terms.select("itemset", "y", "subset", "entropy", F.explode("subset").alias("item")) \
        .join(singles.select("item", F.col("entropy").alias("h1")), "item", "left") \
        .groupBy("itemset", "y", "subset", "entropy").agg(F.sum(F.coalesce("h1", F.lit(0.0))).alias("sub_single"))
    best = subset_single.groupBy("itemset").agg(F.min(F.col("entropy") - F.col("sub_single")).alias("delta"))
    out = single_sum.join(best, "itemset", "left")
    bound = F.col("sum_single") + F.least(F.lit(0.0), F.coalesce(F.col("delta"), F.lit(0.0)))
    return out.select("itemset", bound.alias("bound"))


def all_subsets(items: Sequence[str], size: int) -> list[list[str]]:
    """All subsets of ``items`` with ``size`` members, each sorted ascending."""
    return [sorted(c) for c in combinations(sorted(items), size)]


def pair_entropies(tx: DataFrame, features: DataFrame) -> DataFrame:
    """H({a, b}) for every unordered pair of listed features: ``itemset, entropy``.

    The four cells of a pair come from n_a, n_b, N and the co-occurrence
    count n_ab.  Co-occurrences are counted from each row's own listed items
    (map-side partial aggregation, so the shuffle carries at most one row per
    co-occurring pair and task); a row of m listed items adds m(m-1)/2 pairs,
    bounded by the longest line.  The F(F-1)/2 output pairs are generated
    from feature indices with a sequence per feature and equi-joins, never a
    cross join.
    """
    n = tx.count()
    if n == 0:
        raise ValueError("no transactions")
    feats = features.select("item", "feature_idx")
    n_features = feats.count()
    counts = item_counts(tx, feats.select("item"))
    # Each row keeps only its listed items, sorted, so a pair (a, b) is emitted once with a < b.
    rows = tx.select(F.array_sort(F.col("items")).alias("items"))
    pairs = rows.select(F.posexplode("items").alias("_i", "a"), "items") \
        .select("a", F.explode(F.slice("items", F.col("_i") + 2, 1 << 30)).alias("b")) \
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_ab"))
    # Pairs with an unlisted item are dropped by the join with the generated feature pairs below.
    gen = feats.select(F.col("item").alias("x"), F.col("feature_idx").alias("i")) \
        .select("x", F.explode(F.when(F.col("i") < n_features - 1,
                                      F.sequence(F.col("i") + 1, F.lit(n_features - 1).cast("long")))
                               .otherwise(F.array().cast("array<bigint>"))).alias("j"))
    gen = gen.join(feats.select(F.col("item").alias("y"), F.col("feature_idx").alias("j")), "j")
    gen = gen.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    na = counts.select(F.col("item").alias("a"), F.col("n_with").alias("n_a"))
    nb = counts.select(F.col("item").alias("b"), F.col("n_with").alias("n_b"))
    out = gen.join(pairs, ["a", "b"], "left").join(na, "a").join(nb, "b")
    total = F.lit(float(n))
    nab = F.coalesce(F.col("n_ab"), F.lit(0))
    h = (entropy_term(nab, total) + entropy_term(F.col("n_a") - nab, total)
         + entropy_term(F.col("n_b") - nab, total)
         + entropy_term(total - F.col("n_a") - F.col("n_b") + nab, total) + F.lit(0.0))
    return out.select(F.array("a", "b").alias("itemset"), h.alias("entropy"))
