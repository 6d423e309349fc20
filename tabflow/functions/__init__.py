"""Column expressions shared by the operators: keyed hashing, casting, text."""
from tabflow.functions.keys import fold_of, hash_percent, split_side
from tabflow.functions.text import normalize_area, trim_space, with_upper

__all__ = [
    "fold_of",
    "hash_percent",
    "split_side",
    "normalize_area",
    "trim_space",
    "with_upper",
]
