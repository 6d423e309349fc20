"""Which source rows are new to a target: anti joins on data or on keys.

Two ways to say "equal", both available because callers need both:

- ``null_safe=True`` (default): null equals null and NaN equals NaN, so a
  row with a null field is found once and not appended again on every run.
- ``null_safe=False``: plain SQL equality, where a null never matches; every
  source row with a null key is new on every run.

Text is compared exactly. The target side is reduced to its distinct keys
before the join: partial aggregation collapses a hot key on each mapper, so
a key held by a third of the target rows cannot overload one join task.
Spark chooses broadcast or sort-merge from the measured size of that side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The data columns that identify a listing in the whole-row comparison
LISTING_DATA_COLUMNS = ["SquareFeet", "Bedrooms", "Bathrooms", "Neighborhood", "YearBuilt", "Price"]




# A stand-in value per type for a null key, paired with an is-null flag
_NULL_STAND_IN = {
    "string": "", "boolean": False, "tinyint": 0, "smallint": 0, "int": 0, "bigint": 0,
    "float": 0.0, "double": 0.0,
}


def _key_columns(df: DataFrame, keys: Sequence[str], prefix: str, null_safe: bool) -> list[Column]:
    """Join keys for plain equality; null-safe keys become (value or stand-in, is-null).

    Floating-point keys are compared as their exact text, with both zeros as
    one value and NaN equal to NaN as in Spark's equality. Spark would wrap a
    floating join key in a NaN normalization that no longer matches the
    partitioning of the target's distinct keys, and shuffle those again.
    """
    types = dict(df.dtypes)
    out = []
    for i, k in enumerate(keys):
        c = F.col(f"`{k}`")
        t = types[k]
        if t in ("double", "float"):
            c = F.when(c == 0, F.lit("0")).otherwise(c.cast("string"))
            t = "string"
        if not null_safe:
            out.append(c.alias(f"{prefix}{i}"))
        elif t in _NULL_STAND_IN:
            out += [F.coalesce(c, F.lit(_NULL_STAND_IN[t]).cast(t)).alias(f"{prefix}{i}"),
                    c.isNull().alias(f"{prefix}{i}_null")]
        else:
            out += [F.coalesce(c.cast("string"), F.lit("")).alias(f"{prefix}{i}"),
                    c.isNull().alias(f"{prefix}{i}_null")]
    return out


def row_digest(df: DataFrame, keys: Sequence[str]) -> Column:
    """128-bit digest of the named columns, equal where ``new_rows`` finds rows equal (null-safe)."""
    return F.md5(F.to_json(F.struct(*_key_columns(df, keys, "k", True))).cast("binary"))


def new_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str] | None = None, null_safe: bool = True,
) -> DataFrame:
    """Source rows that match no target row on ``keys``, columns in source order.

    ``keys`` defaults to every column the two share. Unmatched source rows
    that repeat each other all appear. Both sides get the same explicit key
    columns, so the target's distinct-key aggregation is already partitioned
    the way the join needs and its keys are shuffled only once. With
    ``null_safe=False`` target rows with a null key can match nothing and are
    dropped before the shuffle.
    """
    keys = list(keys) if keys is not None else [c for c in source.columns if c in target.columns]
    right_keys = _key_columns(target, keys, "_t", null_safe)
    right = target
    if not null_safe:
        right = right.where(reduce(lambda a, b: a & b, [F.col(f"`{k}`").isNotNull() for k in keys]))
    right = right.select(*right_keys).dropDuplicates()
    left = source.select("*", *_key_columns(source, keys, "_s", null_safe))
    cond = reduce(lambda a, b: a & b, [left["_s" + n[2:]] == right[n] for n in right.columns])
    return left.join(right, cond, "left_anti").select(*[F.col(f"`{c}`") for c in source.columns])


def _row_hashes(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Two differently seeded 64-bit hashes of the named columns, equal where ``row_digest`` is.

    Together they are as long as that digest but take a fraction of the time and half the
    bytes in a shuffle. They suit a comparison that stores no digests.
    """
    columns = _key_columns(df, keys, "k", True)
    return [F.xxhash64(*columns).alias("_digest_a"), F.xxhash64(F.lit(1), *columns).alias("_digest_b")]


def new_rows_by_digest(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``new_rows`` (null-safe), for a target that is much larger than the source.

    Only a 128-bit digest of each target row takes part. Spark broadcasts the digests of a small
    source; for a larger one, the target's digests are shuffled once.
    """
    digest = ["_digest_a", "_digest_b"]
    marked = source.select("*", *_row_hashes(source, keys))
    known = target.select(*_row_hashes(target, keys)).join(
        marked.select(*digest).distinct(), digest, "left_semi").distinct()
    return marked.join(known, digest, "left_anti").select(*[F.col(f"`{c}`") for c in source.columns])


def restrict_to_source_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose ``keys`` occur in ``source``.

    Spark broadcasts the source's distinct keys when their size in bytes allows it, so a
    small micro-batch compared with a large table never shuffles the table.
    """
    source_keys = source.select(*_key_columns(source, keys, "_s", True)).dropDuplicates()
    with_keys = target.select("*", *_key_columns(target, keys, "_t", True))
    cond = reduce(lambda a, b: a & b, [with_keys["_t" + n[2:]] == source_keys[n] for n in source_keys.columns])
    return with_keys.join(source_keys, cond, "left_semi").select(*[F.col(f"`{c}`") for c in target.columns])


def new_rows_by_key(source: DataFrame, target: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Source rows whose key is absent from the target; other columns play no part."""
    return new_rows(source, target, keys=list(keys), null_safe=True)


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """A one-row DataFrame holding the row count, also when it is 0."""
    return df.agg(F.count(F.lit(1)).alias(name))
