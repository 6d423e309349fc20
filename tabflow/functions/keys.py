"""Keyed, seeded hashing: splits and folds that depend only on a row's key.

``randomSplit`` draws per partition, so its result changes with the input's
partitioning and it can separate rows that share a key. A hash of the key is
the same on every run, on any cluster, and keeps repeated keys together. The
rule is plain SQL (md5 of ``'<seed>:<key>'``, first 8 hex digits, modulo 100),
so any engine can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_percent(key: Column | str, seed: int | str = 42) -> Column:
    """0..99 from the first 8 hex digits of ``md5('<seed>:<key>')``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def split_side(
    key: Column | str, seed: int = 42, train_percent: int = 60,
    train: str = "train", test: str = "test",
) -> Column:
    """``train`` when the key's hash percent is below ``train_percent``."""
    return F.when(hash_percent(key, seed) < train_percent, F.lit(train)).otherwise(F.lit(test))


def fold_of(key: Column | str, seed: int = 42, folds: int = 5) -> Column:
    """Cross-validation fold 0..folds-1 from a hash salted apart from the split."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"fold:{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % folds).cast("int")
