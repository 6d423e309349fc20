"""Language and quality models on invented rows: held-out accuracy and odd inputs."""

import random

import pytest
from pyspark.sql import functions as F

from tabflow.llm.languages import fit_languages, identify_languages
from tabflow.llm.quality import fit_quality, score_quality
from tabflow.llm.sampling import sample_ids

SYLLABLES = {"aa": ["la", "ro", "mi", "ta"], "bb": ["schu", "gen", "über", "tz"]}


def sentence(choice, rng, count=30):
    return " ".join("".join(rng.choices(choice, k=rng.randint(1, 3))) for _ in range(count))


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    out = []
    for i in range(160):
        lang = ("aa", "bb")[i % 2]
        good = i % 4 < 2
        text = "\n".join(sentence(SYLLABLES[lang], rng) for _ in range(3))
        if not good:  # made-up junk: one word again and again, in capitals
            text = "\n".join(" ".join([sentence(SYLLABLES[lang], rng, 1).upper() + "!!"] * 30) for _ in range(3))
        out.append((i, text, lang, int(good), "clash"))
    return spark.createDataFrame(out, "doc_id long, text string, lang string, quality int, score string")


ODD = [(1000, None), (1001, ""), (1002, "12 !? 34"), (1003, "rolami " * 400_000), (1004, "\n\n\n"), (1004, "\n\n\n")]


def test_languages(spark, rows):
    model = fit_languages(rows.where("doc_id < 100"), rows_per_language=40, landmarks_per_language=8)
    got = identify_languages(rows.where("doc_id >= 100"), model).join(rows.drop("score"), "doc_id")
    assert got.where("lang = lang_pred").count() == 60
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    answers = [(r.doc_id, r.lang_pred) for r in identify_languages(odd, model).orderBy("doc_id").collect()]
    assert answers == [(1000, "und"), (1001, "und"), (1002, "und"), (1003, "aa"), (1004, "und"), (1004, "und")]
    untaught = fit_languages(rows.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in identify_languages(rows, untaught).collect()} == {"und"}
    assert identify_languages(rows.limit(0), model).count() == 0


def test_quality(spark, rows):
    model = fit_quality(rows, rows.where("doc_id < 100").select("doc_id", "quality"))
    got = {r.doc_id: r.score for r in score_quality(rows, model).collect()}
    assert all((got[i] >= 0.7) == (i % 4 < 2) for i in range(100, 160))
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    scores = score_quality(odd, model).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
    untaught = fit_quality(rows, rows.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert {r.score for r in score_quality(rows, untaught).collect()} == {0.5}
    assert score_quality(rows.limit(0), model).count() == 0


def test_sample_is_bounded_per_label(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, "hot").otherwise("cold").alias("label"))
    counts = {r.label: r["count"] for r in sample_ids(rows, "id", "label", 100).groupBy("label").count().collect()}
    assert counts == {"hot": 100, "cold": 100}
