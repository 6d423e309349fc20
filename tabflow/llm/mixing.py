"""Mixing the sources of a corpus to target weights, as a time-varying curriculum.

Every source has a weight and a schedule that moves it over the run. Its documents
stand in a fixed random order; how many words of that order the mix takes is the
source's target, and integrating the schedule tells at which point of the run each
of them is due. Everything is plain DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import materialize

#: Weights of the sources in order of their names, repeating, the nameless one last.
WEIGHTS = (3.0, 1.0, 2.0)

#: By how much a weight rises (or falls) from the middle of the run to its end.
TILTS = (0.5, -0.5, 0.0)

#: The mix has so many words for each word of the corpus.
DEMAND = 1.5

#: No document is taken more often than this.
MAX_REPEATS = 2

_ROWS_PER_BIN = 4096


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take of each source: ``source``, ``source_size``, ``target``, ``tilt``.

    ``sizes`` has a row per document with ``source`` and ``size``. Sources share
    the demand by weight. None gets more than ``MAX_REPEATS`` times its size; what
    it can't take goes to the others by weight. The common level (words per unit of
    weight) is found in one pass over the sources, ordered by the level at which
    each is exhausted: it is the largest of the levels that remain after giving
    all earlier ones everything they have.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("exhausted_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), turn)
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .select("*", pick(WEIGHTS).alias("weight"), pick(TILTS).alias("tilt"))
        .withColumn("capacity", F.col("source_size") * float(MAX_REPEATS))
        .withColumn("exhausted_at", F.col("capacity") / F.col("weight"))
    )
    given = F.coalesce(F.sum("capacity").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    demand = F.sum("source_size").over(everything) * DEMAND
    return (
        sources.withColumn("level", (demand - given) / left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size",
                F.least("capacity", F.col("level") * F.col("weight")).alias("target"), "tilt")
    )


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """What the mix takes of every document and when, in training order.

    Returns the id, ``size`` (words between white space; 0 for null), ``source_size``,
    ``target``, ``taken`` (words, repeats counted), and ``position`` and
    ``second_position`` between 0 and 1: when the first and the second pass over the
    document are due, null if there is none. A source's taken words add up to its
    rounded target; at most one document of it is taken in part. Documents without
    words, and all documents if no text has any, are taken 0 times.

    The order within a source is by a hash of the id. Offsets in it come from sums
    over bins of a few thousand documents, so a source that holds most of the
    corpus is never ordered in one task.
    """
    words = F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = materialize(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), words.alias("size")), "sizes"
    )
    bins = max(1, sizes.count() // _ROWS_PER_BIN)
    place = F.pmod(F.xxhash64("id", F.lit(17)), F.lit(1 << 40))
    placed = sizes.select("*", place.alias("place")).withColumn(
        "bin", F.floor(F.col("place") * F.lit(bins) / F.lit(1 << 40))
    )
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sizes).withColumnRenamed("source", "of")
    offsets = (
        placed.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
        .withColumn("bin_offset", F.coalesce(F.sum("bin_size").over(before), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .select("of", F.col("bin").alias("of_bin"), "bin_offset", "source_size", "target", "tilt")
    )
    inside = Window.partitionBy("source", "bin").orderBy("place", "id", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    wanted = F.round("target").cast("long")
    clip = lambda due: F.greatest(F.lit(0), F.least("size", due))
    return (
        placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("of_bin")))
        .withColumn("offset", F.col("bin_offset") + F.col("inside"))
        .withColumn("first", clip(wanted - F.col("offset")))
        .withColumn("second", clip(wanted - F.col("source_size") - F.col("offset")))
        .select(
            F.col("id").alias(id_column), "size", "source_size", "target",
            (F.col("first") + F.col("second")).alias("taken"),
            F.when(F.col("first") > 0, _due(F.col("offset"))).alias("position"),
            F.when(F.col("second") > 0, _due(F.col("offset") + F.col("source_size"))).alias("second_position"),
        )
        .orderBy(F.col("position").asc_nulls_last(), id_column)
    )


def training_order(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The mixed corpus: a row per pass over a document, in training order.

    Adds ``position`` and ``taken`` (the words this pass takes) to the columns of
    ``docs``; columns of these names are replaced. Documents the mix leaves out
    are missing, those it repeats stand there twice.
    """
    first = F.least("taken", "size")
    passes = F.array(
        F.struct(F.col("position"), first.alias("taken")),
        F.struct(F.col("second_position").alias("position"), (F.col("taken") - first).alias("taken")),
    )
    due = (
        mix_sources(docs, id_column).select(id_column, F.explode(passes).alias("pass"))
        .select(id_column, "pass.*").where("taken > 0")
    )
    return docs.drop("position", "taken").join(due, id_column).orderBy("position")


def _due(taken_before: Column) -> Column:
    """Point of the run at which the source's schedule has asked for so many words.

    With weight ``1 + tilt * (2t - 1)`` at time ``t``, the share asked for up to
    ``t`` is ``tilt * t^2 + (1 - tilt) * t``; this is its inverse.
    """
    share, tilt = taken_before / F.col("target"), F.col("tilt")
    root = F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * share)
    return F.when(tilt == 0, share).otherwise((root - (1 - tilt)) / (2 * tilt))
