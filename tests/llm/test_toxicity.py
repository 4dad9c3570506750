"""Toxicity scores on texts made up for the test, with invented insults."""

from __future__ import annotations

import random
import zlib

import numpy as np

from tickmetrics.llm.toxicity import BLOCK, distinct_features, fit, toxicity_scores

DOCS = "doc_id long, text string, toxic string"
LABELS = "doc_id long, toxic int, text string"


def made_up(n):
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(n):
        words = [f"{rng.choice('bcdfgl')}{rng.choice('aeiou')}{rng.choice('mnrst')}{rng.choice('aeiou')}x" for _ in range(rng.randrange(5, 90))]
        toxic = rng.random() < 0.15
        if toxic:  # invented insults with one stem and many endings
            words[rng.randrange(len(words))] = "Grumbol" + rng.choice(["", "a", "ek", "ini", "os", "."])
        docs.append((i, " ".join(words), "x"))
        if rng.random() < 0.6:
            labels.append((i, int(toxic), "x"))
    return docs, labels


def test_held_out_toxic_texts_are_found(spark):
    docs, labels = made_up(1500)
    docs += [(-1, None, "x"), (-2, "", "x"), (None, "grumbolek", "x"), (-3, "lorem " * 80_000 + "grumbola", "x")]
    labels += [(-1, None, None), (None, 1, "x"), (5, 0, "x")]
    rows = toxicity_scores(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    truth = {i: "grumbol" in (t or "").lower() for i, t, _ in docs}
    judged = [(truth[r.doc_id], r.predicted) for r in rows if r.held_out]
    toxic = [p for t, p in judged if t]
    assert sum(toxic) >= 0.95 * len(toxic) and sum(p for t, p in judged if not t) <= 0.01 * len(judged)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[-1].score == by_id[-2].score < 0.5 and by_id[-3].predicted == 1 and by_id[None].predicted == 1


def test_labels_of_held_out_documents_change_nothing(spark):
    docs, labels = made_up(400)
    turned = [(i, 1 - y if zlib.crc32(str(i).encode()) % 3 == 1 else y, t) for i, y, t in labels]
    frame = spark.createDataFrame(docs, DOCS)
    one, two = (
        sorted(map(tuple, toxicity_scores(frame, spark.createDataFrame(x, LABELS)).select("doc_id", "predicted").collect()))
        for x in (labels, turned)
    )
    assert one == two


def test_without_confirmed_texts_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "x")], DOCS)
    for labels in ([], [(1, 0, "x")]):
        rows = toxicity_scores(docs, spark.createDataFrame(labels, LABELS)).collect()
        assert [(r.score, r.predicted) for r in rows] == [(0.0, 0)] * 2
    assert toxicity_scores(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect() == []


def test_features_do_not_depend_on_neighbours_or_length():
    rng = random.Random(1)
    texts = [" ".join(f"word{rng.randrange(500)}é" for _ in range(n)).encode() for n in (0, 3, 50, 60_000)] + [None, b"x" * (BLOCK + 9)]
    owner, numbers = distinct_features(texts)
    for i, text in enumerate(texts):
        alone = distinct_features([text])[1]
        assert numbers[owner == i].tolist() == alone.tolist()
    assert len(numbers[owner == 3]) == len(np.unique(distinct_features([b" ".join(set(texts[3].split()))])[1]))


def test_unlabelled_positives_do_not_hide_the_pattern():
    confirmed = [np.array([1, 2])] * 30
    unlabelled = [np.array([1, 2])] * 20 + [np.array([2, 3])] * 80
    features, weights, bias = fit(confirmed, unlabelled, 0.2)
    score = dict(zip(features.tolist(), weights))
    assert score[1] + score.get(2, 0) + bias > 1 > 0 > score.get(2, 0) + score.get(3, 0) + bias
