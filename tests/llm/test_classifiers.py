"""Learned scores on held-out labels, and on odd rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import quality, toxicity
from shoplens.llm.toxicity import BlockMaxIndex
from tests.conftest import data_dir
from tests.llm.rows import DOCS_SCHEMA, documents


def _held_out(spark, report, column, folder="sf0.01"):
    labels = spark.read.parquet(os.path.join(data_dir(folder), "labels.parquet"))
    return report(spark, data_dir(folder)).where("held_out").join(labels, "doc_id").select("predicted", F.col(column).alias("label")).where("label is not null").toPandas()


def test_quality_on_held_out_labels(spark):
    rows = _held_out(spark, quality.quality_report, "quality")
    assert (rows.predicted == rows.label).mean() > 0.95


def test_toxicity_on_held_out_labels(spark):
    rows = _held_out(spark, toxicity.toxicity_report, "toxic")
    assert (rows[rows.label == 0].predicted == 0).all()
    assert (rows[rows.label == 1].predicted == 1).mean() > 0.6
    rows = _held_out(spark, toxicity.toxicity_report, "toxic", "sf0.1")
    assert (rows[rows.label == 0].predicted == 1).mean() < 0.01
    assert (rows[rows.label == 1].predicted == 1).mean() >= 0.85


def test_curve_gives_the_share_of_labels():
    seen = np.repeat([[0.0], [1.0]], 1000, axis=0)
    labels = np.concatenate([np.arange(1000) % 10 == 0, np.arange(1000) % 5 > 0]).astype(int)
    at, factor = toxicity.fit_curve(seen, labels, np.ones(2000))
    assert [1 / (1 + np.exp(-at)), 1 / (1 + np.exp(-at - factor))] == pytest.approx([0.1, 0.8], abs=0.01)


@pytest.mark.parametrize("known", [0, 1, 2])
def test_odd_rows_and_few_labels(spark, known):
    docs = spark.createDataFrame(documents(), DOCS_SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), (F.col("doc_id") % 2).cast("int").alias("quality"))
    labels = labels.where(F.col("quality") < known)
    judged = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels), "score")
    assert judged.columns == docs.columns
    assert judged.where("score.score between 0 and 1").count() == len(documents())
    scored = quality.with_quality(docs, quality.fit_quality(docs, labels), "score")
    assert scored.where("score between 0 and 1").count() == len(documents())


def test_only_copies_with_the_same_label_merge(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeghiklmnoprstu", k=7)) for _ in range(300)]
    # One long word stands in all of them; apart from that, only the last three resemble an earlier one.
    texts = [" ".join(["extraordinarily", *rng.choices(words, k=60)]) for _ in range(40)]
    rows = [(i, text, i % 2) for i, text in enumerate(texts)]
    rows += [(40, texts[0], 0), (41, texts[1] + " end", 1), (42, texts[2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    kept = docs.groupBy("toxic").applyInPandas(toxicity._without_copies, docs.schema)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40), 42]
    # Every example has the telling word of its label, so a model without lost examples knows both.
    told = docs.where("doc_id < 40").withColumn("text", F.concat("text", F.when(F.col("toxic") == 1, " grobian").otherwise(" freundlich")))
    model = toxicity.fit_toxicity(told, told.select("doc_id", "toxic"))
    assert sorted(model.example_ids.tolist()) == list(range(40))


def test_block_index_is_exact():
    rng = random.Random(2)
    rows = []
    for _ in range(700):
        raw = {t: rng.random() for t in rng.sample(range(30), rng.randrange(1, 5))}
        norm = sum(w * w for w in raw.values()) ** 0.5
        rows.append({t: w / norm for t, w in raw.items()})
    index = BlockMaxIndex(rows, 30)
    for query in rows[:60]:
        scores = [sum(w * row.get(t, 0) for t, w in query.items()) for row in rows]
        best = sorted((score for score in scores if score > 0), reverse=True)[:10]
        found = index.nearest(query, 10)
        assert [s for s, _ in found] == pytest.approx(best, abs=1e-9)
        assert all(scores[i] == pytest.approx(s, abs=1e-9) for s, i in found)
