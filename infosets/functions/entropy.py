"""Entropy column expressions.

Entropies are in nats.  With g(x) = x ln x and g(0) = 0, the entropy of a
histogram with cells n over N rows is ``ln N - sum(g(n)) / N``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Members of an itemset in one long of a pattern.
WORD_BITS = 62


def bit(j: Column) -> Column:
    """2^j as a ``long`` for a column j in 0..62 (exact: powers of two are exact doubles)."""
    return F.pow(F.lit(2.0), j).cast("long")


def xlogx(x: Column) -> Column:
    """g(x) = x * ln(x) with g(0) = 0 (Spark's ``ln(0)`` is null)."""
    xd = x.cast("double")
    return F.when(xd > 0, xd * F.log(xd)).otherwise(F.lit(0.0))


def entropy_term(n: Column, total: Column) -> Column:
    """-(n/N) ln(n/N) for one histogram cell; an empty cell adds 0."""
    p = n.cast("double") / total.cast("double")
    return F.when(p > 0, -p * F.log(p)).otherwise(F.lit(0.0))


def entropy_from_counts(n: Column, total: Column) -> Column:
    """Aggregate: -sum (n/N) ln(n/N) over the cells of a group."""
    return F.sum(entropy_term(n, total))


def binary_entropy(n_with: Column, total: Column) -> Column:
    """Entropy of a single feature present in ``n_with`` of ``total`` rows."""
    return entropy_term(n_with, total) + entropy_term(total - n_with, total)


def pattern_mask(items: Column, itemset: Sequence[str] | Column) -> Column:
    """Bitmask of which members of ``itemset`` a row holds, as an array of longs with 62 members in each.

    A member's bit is set when the row's ``items`` contain it.  The
    itemset is either a Python list (bound as literals, the fast path) or an
    array column, for example a per-group prefix joined onto the rows.
    """
    zero = F.lit(0).cast("long")
    if isinstance(itemset, Column):
        flags = F.transform(itemset, lambda x, j: F.when(F.array_contains(items, x), bit(j % WORD_BITS)).otherwise(zero))
        words = F.sequence(F.lit(0), F.floor(F.greatest(F.size(itemset) - 1, F.lit(0)) / WORD_BITS).cast("int"))
        return F.transform(words, lambda w: F.aggregate(F.slice(flags, w * WORD_BITS + 1, WORD_BITS), zero, lambda acc, b: acc + b))
    members = list(itemset)
    words = []
    for start in range(0, max(len(members), 1), WORD_BITS):
        word = zero
        for j, member in enumerate(members[start:start + WORD_BITS]):
            word = word + F.when(F.array_contains(items, F.lit(member)), F.lit(1 << j).cast("long")).otherwise(zero)
        words.append(word)
    return F.array(*words)


def mask_to_items(mask: Column, itemset: Column) -> Column:
    """The members of ``itemset`` whose bit is set in ``mask``, in itemset order."""
    return F.filter(itemset, lambda x, j: F.get(mask, F.floor(j / WORD_BITS).cast("int")).bitwiseAND(bit(j % WORD_BITS)) != 0)
