"""Corpus queries over a data set folder with ``documents``, ``labels`` and other tables.

Each takes the session and the folder, applies one operator of this package to
the whole table and returns a row for every row of it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.contamination import find_contamination, is_contaminated
from tabflow.llm.embeddings import near_duplicate_vectors
from tabflow.llm.importance import resample
from tabflow.llm.languages import fit_languages, identify_languages
from tabflow.llm.licenses import scan_licenses
from tabflow.llm.mixing import mix_sources
from tabflow.llm.neardups import near_duplicates
from tabflow.llm.quality import fit_quality, score_quality
from tabflow.llm.repeats import remove_repeats
from tabflow.llm.sampling import remainder
from tabflow.llm.tokenfiles import read_token_files, write_token_files
from tabflow.llm.tokens import count_tokens
from tabflow.llm.warc import read_archives, write_archives
from tabflow.llm.whitening import whiten_vectors
from tabflow.session import scratch_path

#: A document is good from this score on.
GOOD_SCORE = 0.7

#: Tokens that fit into one training sequence.
SEQUENCE_TOKENS = 512

#: Token id that ends each document in the token files.
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the two thirds not held out."""
    docs = _table(spark, root, "documents")
    held_out = remainder("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and whether they exceed a sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(_table(spark, root, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from labelled documents that aren't held out."""
    docs = _table(spark, root, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = fit_quality(docs, _table(spark, root, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words the training mix takes of every document, and when."""
    return mix_sources(_table(spark, root, "documents"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document, and whether they taint it."""
    found = find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    path = scratch_path(spark, "archives")
    write_archives(_table(spark, root, "pages"), path)
    return read_archives(spark, path).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of documents that share 85% of their 3-word shingles."""
    return near_duplicates(_table(spark, root, "documents"), shingle_words=3, percent=85)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(_table(spark, root, "embeddings"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that stand earlier are removed."""
    return remove_repeats(_table(spark, root, "documents")).drop("kept")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents, read the files back and list what they hold."""
    path = scratch_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(_table(spark, root, "documents"), tokenizer, path, end_id=END_OF_DOCUMENT)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of the documents so that their words resemble the benchmark's."""
    drawn = resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings along their eight main directions, scaled to variance 1."""
    return whiten_vectors(_table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
