"""The quality classifier: features against plain Python, and accuracy on documents that it hasn't seen."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pointcluster.llm.plans import document_quality
from pointcluster.llm.quality import LENGTH, features, learn_quality, score_quality

TEXTS = [None, "", " \n", "one", "one  one two!! two!!", "é1a ... é1a", "x y " * 30_000]


def test_features_are_single_tokens_and_pairs():
    at, amount, first = features(pa.array(TEXTS))
    for i, text in enumerate(TEXTS):
        tokens = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+|[^0-9A-Za-z\x80-\U0010ffff \t-\r]+", text or "")
        distinct = set(tokens) | set(zip(tokens, tokens[1:]))
        assert first[i + 1] - first[i] == len(distinct)
        if distinct:
            assert np.isclose(np.linalg.norm(amount[first[i] : first[i + 1]]), LENGTH)
    # The same text has the same features wherever it stands.
    alone, _, _ = features(pa.array([TEXTS[4]]))
    assert (alone == at[first[4] : first[5]]).all()


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held = document_quality(spark, folder).join(labels, "doc_id").where("held_out and quality is not null")
    right = held.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("right"))
    right = {r.quality: r.right for r in right.collect()}
    assert right[1] > 0.98 and right[0] > 0.85


def test_odd_texts_and_labels(spark):
    rng = random.Random(4)
    good = [" ".join(rng.choices("abcdefgh", k=20)) for _ in range(60)]
    rows = [(i, text, 1) for i, text in enumerate(good)] + [(100 + i, text.replace(" ", " ## "), 0) for i, text in enumerate(good)]
    rows += [(200 + i, text, None) for i, text in enumerate(TEXTS)] + [(None, "a b", 1), rows[0]]
    documents = spark.createDataFrame([(i, text, "old") for i, text, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows[:-1]] + [(500, 7)], "doc_id long, label int")
    weights = learn_quality(documents, labels)
    found = score_quality(documents, weights)
    assert found.columns == ["doc_id", "text", "score"] and found.count() == len(rows)
    scores = {r.doc_id: r.score for r in found.collect()}
    assert all(0 <= score <= 1 for score in scores.values())
    assert min(scores[i] for i in range(60)) > max(scores[i] for i in range(100, 160))
    assert scores[200] == scores[201] == scores[202]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    weights = learn_quality(empty, spark.createDataFrame([], "doc_id long, label int"))
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert not weights.any() and [r.score for r in score_quality(one, weights).collect()] == [0.5]
    assert score_quality(empty, weights).collect() == []
