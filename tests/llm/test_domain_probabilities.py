"""The domains' probabilities against the fitted pipeline's own."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from millwright.llm import mixing, queries

#: Made up: capitals that change in length or by place, all kinds of blanks, long words, and none at all.
TEXTS = [None, "", " \t\n", "İstanbul ΟΔΟΣ\x0bΣΑΣ\tÉTÉ", "a ab abc abcd abcde \U0001f600", "y" * 63 + " " + "y" * 64 + " " + "é" * 99, "calm " * 9_000]


def test_probabilities_equal_the_pipelines(spark):
    rows = [(i, f"calm text {i}" if i % 3 else f"Noise JUNK é{i}", "good" if i % 3 else "poor") for i in range(60)]
    labelled = spark.createDataFrame(rows, "id long, text string, domain string")
    model = mixing.fit_domains(labelled, ["good", "toxic", "poor"])
    docs = labelled.select("text").union(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
    words = docs.withColumn(mixing.WORDS, mixing.words(F.coalesce("text", F.lit(""))))
    found = model.classifier.transform(words).select(vector_to_array("probability").alias("own"), model.posteriors(F.col("text")).alias("all")).toPandas()
    assert len(found) == 67
    assert np.allclose(np.stack(found["own"]), np.stack(found["all"])[:, [0, 2]], rtol=1e-12, atol=0)
    assert not np.stack(found["all"])[:, 1].any()


def test_tokens_and_probabilities_take_one_pass(spark, tokenizers_folder):
    rows = [(i, "calm" if i % 2 else "noise", "good" if i % 2 else "poor") for i in range(20)]
    labelled = spark.createDataFrame(rows, "id long, text string, domain string")
    model = mixing.fit_domains(labelled, ["good", "poor"])
    counted = queries.with_token_counts(labelled)
    plan = counted.select("n_tokens", model.posteriors(counted.text))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
