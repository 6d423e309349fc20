"""From raw documents to a training mix, stage by stage.

Bad documents go first, so that later stages compare less. One document of each
near-duplicate group stays; then passages that still repeat are cut out of what is
left. Documents tainted by benchmark items go, and the rest is mixed by source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.contamination import find_contamination, is_contaminated
from tabflow.llm.mixing import training_order
from tabflow.llm.neardups import near_duplicates
from tabflow.llm.quality import fit_quality, keep_good
from tabflow.llm.repeats import remove_repeats
from tabflow.session import materialize

#: Documents below this quality go.
GOOD_SCORE = 0.7


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model, learned from all labels, finds good."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_good(docs, model, GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its 5-word shingles.

    Documents without an id aren't compared and stay.
    """
    known = docs.where("doc_id is not null")
    kept = near_duplicates(known).where("kept").select("doc_id")
    return known.join(kept, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes or more that stand in earlier ones.

    A document that consists of such passages only is gone; one that had no text stays, and
    so does one without an id.
    """
    known = F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    cut = remove_repeats(docs.where(known), carried=[c for c in docs.columns if c != "text"])
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}
    left = cut.where("n_removed < n_bytes or n_bytes = 0").select(
        *[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]
    )
    return left.unionByName(docs.where(~known))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are passages of benchmark items."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where(is_contaminated()).select("doc_id"), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix in training order: a row for each pass over a document."""
    return training_order(docs)


STAGES = [
    ("quality", drop_bad_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("contamination", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data set, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
