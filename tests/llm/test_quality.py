"""Boosted trees and the quality model: exactness of scoring, held-out accuracy."""

import os
import zlib

import numpy as np

from quarry.llm import quality
from quarry.llm.boosting import fit


def test_trees_learn_an_interaction_and_score_like_a_walk():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(4000, 5))
    classes = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(int)
    model = fit(rows[:3000], classes[:3000])
    scores = model.scores(rows[3000:])
    assert ((scores > 0.5) == classes[3000:]).mean() > 0.95
    for row, score in zip(rows[3000:3050], scores):
        total = model.start
        for feature, cut, value in zip(model.feature, model.cut, model.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > cut[node] else 1)
            total += value[node - len(feature)]
        assert abs(1 / (1 + np.exp(-total)) - score) < 1e-12


def test_one_class_or_no_rows_give_a_constant():
    assert fit(np.zeros((0, 3)), []).scores(np.zeros((2, 3))).tolist() == [0.5, 0.5]
    assert (fit(np.zeros((4, 3)), [1, 1, 1, 1]).scores(np.ones((2, 3))) > 0.9).all()
    assert fit(np.zeros((4, 3)), [1, 0, 1, 0]).scores(np.zeros((0, 3))).shape == (0,)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = quality.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert all(h == (zlib.crc32(str(i).encode()) % 3 == 1) for h, i in zip(scored.held_out, scored.doc_id))
    own = scored[scored.held_out]
    good, bad = own[own.quality == 1], own[own.quality == 0]
    assert (good.predicted == 1).mean() > 0.97 and (bad.predicted == 0).mean() > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, "", 3), (None, "x\n", 3), (4, "a b\n" * 50000, 3), (5, "\n\n!", 3)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (None, 1), (4, 0), (4, 1), (5, 7)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    model = quality.train_quality_model(docs, labels)
    scores = [r["q"] for r in quality.with_quality(docs, model, "q").collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert quality.keep_good(docs.limit(0), labels.limit(0)).count() == 0
    assert np.isfinite([quality.statistics(t) for t in (b"\n", b"a", b"a\n", b"\na", "é".encode())]).all()
