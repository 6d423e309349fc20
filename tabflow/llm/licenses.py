"""Licence notices in texts, found by diagonal voting.

Every pair of neighbouring words of a text is joined to the places where the same
pair stands in a licence template. A pair votes for the diagonal on which text and
template run in parallel: the word at which the template would start. Diagonals
side by side are one notice with a word more or less; how much of the template
their votes cover decides whether it is one. Then the words that tell licences apart
are checked: a notice needs its version, and words that change its meaning vote against
it. Everything is plain DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a licence wherever they stand in full, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Notice:
    """A licence notice, which also counts with a few words changed.

    ``text`` is in lower case, without signs. Of ``deciding``, a part of the text, no word may
    differ. ``changing`` lists words and word pairs that make the notice a different one, by
    the place in the notice near which they stand. A single word there must not be the
    first of a pair in any notice.
    """

    label: str
    text: str
    deciding: str = ""
    changing: tuple[tuple[int, tuple[str, ...]], ...] = ()


_DENIED = (0, ("not", "never"))
_OTHER_GPL = ("lesser", "affero", "library")
_RESTRICTED = (
    "noncommercial", "commercial", "noderivatives", "noderivs", "derivatives", "sharealike", "alike",
    "attribution nc", "attribution nd", "attribution sa", "by nc", "by nd", "by sa",
)
_GPL_TERMS = (
    "under the terms of the gnu general public license as published by the free software foundation "
    "either version {} of the license"
)
_CC = "licensed under a creative commons attribution {} international license"

NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "version 2",
           (_DENIED, (6, tuple(f"2 {minor}" for minor in range(1, 10))))),
    *(
        notice
        for version in "32"
        for notice in (
            Notice(f"gpl-{version}.0", f"licensed under the gnu general public license version {version}",
                   f"version {version}", (_DENIED, (4, _OTHER_GPL))),
            Notice(f"gpl-{version}.0", _GPL_TERMS.format(version), f"version {version}", ((6, _OTHER_GPL),)),
        )
    ),
    Notice("cc-by-4.0", _CC.format("4 0"), "4 0", (_DENIED, (3, _RESTRICTED), (6, _RESTRICTED))),
    Notice("cc-by-nc", "cc by nc", "cc by nc", ((2, ("nc sa", "nc nd")),)),
    Notice("cc-by-nc-sa", "cc by nc sa", "cc by nc sa"),
    Notice("cc-by-nc-nd", "cc by nc nd", "cc by nc nd"),
    Notice("cc-by-nd", "cc by nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa", "cc by sa"),
    Notice("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           changing=((2, ("not",)), (11, ("organization",)), (15, ("font", "unicode")))),
    Notice("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted",
           changing=((13, ("not", "never", "prohibited", "forbidden")),)),
)

#: Share of a notice's word pairs that must be there, and how far apart diagonals may lie.
COVERAGE = 0.8
DIAGONAL_GAP = 2

#: The vote against a notice, above those of its word pairs.
_AGAINST = 1 << 40

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def templates(spark: SparkSession, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """A row per word pair of each template and per change to it, and one row that every text matches once."""
    rows = []
    for text, label in PHRASES.items():
        pairs = _pairs(text)
        rows += [(*pair, label, at, 1 << at, len(pairs), 0, True) for at, pair in enumerate(pairs)]
    for notice in notices:
        pairs = _pairs(notice.text)
        needed = sum(1 << pairs.index(pair) for pair in _pairs(notice.deciding))
        rows += [(*pair, notice.label, at, 1 << at, len(pairs), needed, False) for at, pair in enumerate(pairs)]
        for at, changes in notice.changing:
            rows += [(*[*x.split(), None][:2], notice.label, at, _AGAINST, len(pairs), needed, False) for x in changes]
    columns = "label string, at int, vote long, pairs int, needed long, exact boolean"
    pairs = spark.createDataFrame(rows, f"a string, b string, {columns}")
    end = spark.createDataFrame([(None, 0, 1, None, None, None)], columns)
    return pairs.select(F.xxhash64("a", "b").alias("pair"), *end.columns).unionByName(
        end.select(_end().alias("pair"), "*")
    )


def _pairs(text: str) -> list[tuple[str, str]]:
    words = text.split()
    return list(zip(words, words[1:]))


def scan_licenses(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Licence labels of every text.

    Returns the id, ``n_words``, ``n_base`` (places of ``PHRASES``), ``first_word``
    and ``last_word`` (their smallest and largest start, or null), ``base_labels``
    (labels of these places), ``labels`` (those of the notices, too) and ``score``,
    the largest covered share of any template found. Words are runs of letters,
    digits and non-ASCII characters; a null text has none, no labels and score 0.
    Rows that share an id are read as parts of one document.

    Only pairs that stand in a template and words that change one leave the scan, so
    most words cost no shuffle. Other notices can be given as ``notices``, of up to 40 words each.
    """
    separated = F.split(F.lower(F.coalesce(text_column, F.lit(""))), _SEPARATORS)
    words = docs.select(F.col(id_column).alias("id"), F.array_remove(separated, "").alias("words"))
    single = sorted({x for notice in notices for _, changes in notice.changing for x in changes if " " not in x})
    pairs = F.transform("words", lambda word, i: F.xxhash64(word, F.when(~word.isin(single), F.get("words", i + 1))))
    votes = (
        # The closing mark keeps texts without a vote, and its place is their number of words.
        words.select("id", F.posexplode(F.concat(pairs, F.array(_end()))).alias("place", "pair"))
        .join(F.broadcast(templates(docs.sparkSession, notices)), "pair")
        .select("id", "label", "pairs", "needed", "exact", (F.col("place") - F.col("at")).cast("long").alias("diagonal"), "vote")
        .repartition("id")
    )
    diagonals = votes.groupBy("id", "label", "pairs", "needed", "exact", "diagonal").agg(F.bit_or("vote").alias("votes"))
    in_order = Window.partitionBy("id", "label", "exact", "pairs").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > DIAGONAL_GAP)
    covered = F.bit_count(F.col("votes").bitwiseAND(_AGAINST - 1)) / F.col("pairs")
    decided = F.col("votes").bitwiseAND(F.col("needed").bitwiseOR(F.lit(_AGAINST))) == F.col("needed")
    notices = (
        diagonals.withColumn("notice", F.sum(F.coalesce(apart.cast("int"), F.lit(0))).over(in_order))
        .groupBy("id", "label", "pairs", "needed", "exact", "notice")
        .agg(F.bit_or("votes").alias("votes"), F.min("diagonal").alias("start"))
        .withColumn("covered", covered)
        .where(F.col("label").isNull() | decided & (F.col("covered") >= F.when(F.col("exact"), 1.0).otherwise(COVERAGE)))
    )
    place = F.when(F.col("exact"), F.col("start"))
    joined = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    return notices.groupBy("id").agg(
        F.max(F.when(F.col("label").isNull(), F.col("start"))).alias("n_words"),
        F.count(place).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), joined("label").alias("labels"),
        F.coalesce(F.max("covered"), F.lit(0.0)).alias("score"),
    ).withColumnRenamed("id", id_column)


def _end():
    return F.lit(0).cast("long")
