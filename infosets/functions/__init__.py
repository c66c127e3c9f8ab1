"""Column expressions shared by the operators."""

from infosets.functions.entropy import entropy_from_counts, pattern_mask, xlogx
from infosets.functions.text import normalize_text_expr, split_items_expr, is_blank_expr

__all__ = [
    "entropy_from_counts",
    "pattern_mask",
    "xlogx",
    "normalize_text_expr",
    "split_items_expr",
    "is_blank_expr",
]
