"""Row positions, position slices, first rows and top-k in an explicit order.

A global ``row_number()`` window sorts every row in one task, and a large
``limit`` ends in one partition too. Positions here are computed the way a
distributed ``zipWithIndex`` works, in DataFrame terms:

1. sort with ``orderBy`` (a range-partitioned shuffle; the sort key ends in a
   per-row tiebreaker, so even a key shared by a third of the rows is split
   over many partitions);
2. tag every row with ``monotonically_increasing_id()``, whose upper bits are
   the partition index and lower bits the row's index inside the partition;
3. write the tagged rows once to the checkpoint folder (so a lost executor
   never renumbers against a different sort), and count rows per partition;
4. add the running count of earlier partitions, a table with one row per
   partition, joined by broadcast.

Only the per-partition counts reach the driver side of the plan; they are
bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StructField, StructType

from tabflow.session import materialize

_LOW_BITS = (1 << 33) - 1


def _sort_columns(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order_by]


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "position", start: int = 1,
) -> DataFrame:
    """Add ``name``: consecutive positions from ``start`` in the given order.

    Rows equal in every sort key take consecutive positions in an arbitrary
    order; give a total order for a reproducible result.
    """
    cols = df.columns
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = tagged.orderBy(*_sort_columns(order_by), F.col("_tie"))
    slotted = materialize(ordered.withColumn("_slot", F.monotonically_increasing_id()), "row-index")
    part = F.shiftright(F.col("_slot"), 33)
    counts = slotted.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (slotted.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .select(*[F.col(f"`{c}`") for c in cols],
                    (F.col("_offset") + (F.col("_slot").bitwiseAND(F.lit(_LOW_BITS))) + F.lit(start))
                    .cast("bigint").alias(name)))


#: Leading bits by which one pass of a selection counts keys: at most this many counts a range.
_RADIX_BITS = 12


def keys_at_positions(df: DataFrame, key: str, positions: Sequence[int]) -> dict[int, object]:
    """The values of ``key`` at 1-based positions of ascending order, nulls first.

    Whole-number keys are found by radix selection, without sorting. Of other keys, only the
    key column is sorted, once for all positions. Positions past the end are absent.
    """
    wanted = sorted({int(p) for p in positions if p >= 1})
    if not wanted:
        return {}
    if isinstance(df.schema[key].dataType, IntegralType):
        return _select_whole_numbers(df, key, wanted)
    numbered = with_row_index(df.select(key), [key], name="_pos")
    return {int(r["_pos"]): r[key] for r in numbered.where(F.col("_pos").isin(wanted)).collect()}


def _select_whole_numbers(df: DataFrame, key: str, positions: Sequence[int]) -> dict[int, int | None]:
    """Keys at positions by radix selection.

    Keys are counted by their leading bits. The counts tell in which range a position lies,
    and only keys of such ranges are counted by their next bits. A pass reads the key column,
    sends one count per range to the driver and shuffles nothing else. Each pass settles 12
    bits: two passes for up to 16 million dense keys, six for any 64-bit keys.
    """
    k = F.col(f"`{key}`").cast("bigint")
    low, high, known, rows = df.agg(F.min(k), F.max(k), F.count(k), F.count(F.lit(1))).first()
    nulls = rows - known
    found: dict[int, int | None] = {p: None for p in positions if p <= nulls}
    shift = None
    # Each open position with its range (the leading bits) and its rank there.
    left = {p: (0, p - nulls) for p in positions if nulls < p <= rows}
    inside = k.isNotNull()
    while left and shift != 0:
        before = shift
        if before is None:  # leading bits that all keys share are skipped
            shift = max(0, (high - low).bit_length() - _RADIX_BITS)
        else:
            shift = max(0, before - _RADIX_BITS)
        counted = df.where(inside).groupBy(F.shiftright(k, shift).alias("range")).count().collect()
        counts = sorted((r["range"], r["count"]) for r in counted)
        for p, (bits, rank) in left.items():
            for value, count in counts:
                if before is not None and value >> (before - shift) != bits:
                    continue
                if rank <= count:
                    left[p] = value, rank
                    break
                rank -= count
        spans = sorted({bits for bits, _ in left.values()})
        inside = reduce(or_, [k.between(bits << shift, ((bits + 1) << shift) - 1) for bits in spans], F.lit(False))
    return found | {p: bits for p, (bits, _) in left.items()}


def head_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows at positions ``<= n`` of ascending ``key`` order, for a unique key.

    The cut becomes a plain ``key <= value`` filter that Parquet scans push down,
    so the wide table is never sorted.
    """
    if n <= 0:
        return df.limit(0)
    cut = keys_at_positions(df, key, [n]).get(n)
    return df if cut is None else df.where(F.col(key) <= F.lit(cut))


def range_by_key(df: DataFrame, key: str, lo: int, hi: int, start: int = 1, name: str = "position") -> DataFrame:
    """Rows with ``lo < position <= hi`` of ascending unique ``key``, plus ``position``.

    Positions count from ``start``. The slice is cut by key values first and
    only its rows are numbered.
    """
    shift = 1 - start
    a, b = lo + shift, hi + shift
    cuts = keys_at_positions(df, key, [a, b])
    cond = F.lit(True)
    if a >= 1:
        if a not in cuts:
            return with_row_index(df.limit(0), [key], name=name, start=max(lo + 1, start))
        cond = cond & (F.col(key) > F.lit(cuts[a]))
    if b < 1:
        cond = F.lit(False)
    elif b in cuts:
        cond = cond & (F.col(key) <= F.lit(cuts[b]))
    return with_row_index(df.where(cond), [key], name=name, start=max(lo + 1, start))


def slice_rows(df: DataFrame, index: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows with ``lo < index <= hi``; either bound may be omitted."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(index) > F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(index) <= F.lit(hi))
    return df.where(cond)


def position_slice(
    df: DataFrame, order_by: Sequence[Column | str], lo: int | None = None, hi: int | None = None,
    start: int = 1, name: str = "position",
) -> DataFrame:
    """Rows at positions ``(lo, hi]`` of the order, positions from ``start``."""
    return slice_rows(with_row_index(df, order_by, name=name, start=start), name, lo, hi)


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by the named columns, ascending with nulls last, or all when fewer.

    Only the named columns are sorted; the row at position ``n`` then gives a cut that
    filters the table. Of rows equal to the cut, as many stay as fill up ``n``.
    """
    if n <= 0:
        return df.limit(0)
    key = F.struct(*[x for c in order_by for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))])
    numbered = with_row_index(df.select(key.alias("_key")), ["_key"])
    cut = numbered.where(F.col("position") == n).select("_key")
    first_equal = numbered.where(F.col("_key") == cut.scalar()).agg(F.min("position")).first()[0]
    if first_equal is None:
        return df
    return df.where(key < cut.scalar()).unionAll(df.where(key == cut.scalar()).limit(n - first_equal + 1))


def skip_first(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """All rows but the first of the order; of rows equal to it in every column, one goes.

    The order must tell apart all rows that differ. The table is neither sorted nor
    shuffled: one row is found as a top-1 and compared with the others.
    """
    first = df.orderBy(*_sort_columns(order_by)).limit(1)
    renamed = F.broadcast(first.toDF(*[f"_first{i}" for i in range(len(df.columns))]))
    same = F.lit(True)
    for i, c in enumerate(df.columns):
        same = same & F.col(f"`{c}`").eqNullSafe(F.col(f"_first{i}"))
    others = df.join(renamed, same, "left_anti")
    return others.unionAll(df.join(renamed, same, "left_semi").exceptAll(first))


def top_rows(df: DataFrame, n: int, order_by: Sequence[Column | str], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of the order with ``rank`` 1..n (a top-k report)."""
    sort = _sort_columns(order_by)
    top = df.orderBy(*sort).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*sort)).alias(rank), *df.columns)


def prefix_scan(
    df: DataFrame, order_by: Sequence[Column | str], value: str, how: str, name: str,
    exclusive: bool = True,
) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` over the earlier rows of the order.

    With ``exclusive=True`` a row's own value is left out; nulls are skipped,
    and a row with no earlier value gets null (``max``) or 0 (``sum``). Rows
    are sorted once across the cluster; each partition is scanned with a
    vectorized NumPy accumulate, and the totals of earlier partitions (one row
    per partition) are combined in by broadcast.
    """
    import numpy as np

    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    cols = df.columns
    work = (df.withColumn("_v", F.col(value).cast("double"))
            .orderBy(*_sort_columns(order_by))
            .withColumn("_part", F.spark_partition_id()))
    schema = StructType([*work.schema.fields, StructField("_local", DoubleType())])

    def scan(batches):
        carry = None
        for pdf in batches:
            arr = pdf["_v"].to_numpy(dtype="float64", na_value=np.nan)
            if how == "sum":
                filled = np.nan_to_num(arr, nan=0.0)
                inclusive = np.cumsum(filled) + (0.0 if carry is None else carry)
                local = inclusive - filled if exclusive else inclusive
                if len(inclusive):
                    carry = float(inclusive[-1])
            else:
                seq = np.concatenate([[np.nan if carry is None else carry], arr])
                acc = np.fmax.accumulate(seq)
                local = acc[:-1] if exclusive else acc[1:]
                carry = None if np.isnan(acc[-1]) else float(acc[-1])
            yield pdf.assign(_local=local)

    scanned = materialize(work.mapInPandas(scan, schema), "prefix-scan")
    part_total = F.sum("_v") if how == "sum" else F.max("_v")
    totals = scanned.groupBy("_part").agg(part_total.alias("_t"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = (F.sum("_t") if how == "sum" else F.max("_t")).over(before)
    offsets = totals.select("_part", carry_in.alias("_carry"))
    local = F.when(~F.isnan("_local"), F.col("_local"))
    if how == "sum":
        combined = F.coalesce(F.col("_carry"), F.lit(0.0)) + F.coalesce(local, F.lit(0.0))
    else:
        combined = F.greatest(F.col("_carry"), local)
    return (scanned.join(F.broadcast(offsets), "_part")
            .select(*[F.col(f"`{c}`") for c in cols], combined.alias(name)))
