"""The toxicity network against plain computations and held-out labels."""

import os
import random

import numpy as np

from adlake.llm import toxicity


def test_responses_are_pooled_over_whole_texts(monkeypatch):
    rng = random.Random(1)
    texts = [None, "", "one", "ONE", " ".join(f"w{rng.randrange(90)}" for _ in range(300)), "..", "a b", " ".join(f"w{i}" for i in range(50))]
    network = toxicity.Network.fresh()
    expected = []
    for text in texts:
        words = toxicity.read_words([text])
        rows = [sum(network.words[s] for s in slots) for slots in words.slots]
        best = []
        for filters, bias in zip(network.filters, network.bias, strict=True):
            windows = [sum(rows[at + j] @ part for j, part in enumerate(filters)) + bias for at in range(words.ends[0] + 1)]
            best.append(np.maximum(np.max(windows, axis=0), 0))
        expected.append(np.concatenate(best) @ network.out + network.start[0])
    for at_once in (1 << 16, 7):
        monkeypatch.setattr(toxicity, "_WORDS_AT_ONCE", at_once)
        assert np.allclose(network.logits(toxicity.read_words(texts)), expected, atol=1e-4)
    scores = network.score(texts)
    assert scores[0] == scores[1] == scores[5] and scores[2] == scores[3] and ((scores >= 0) & (scores <= 1)).all()
    assert len(network.score([])) == 0


def test_languages_are_guessed_by_function_words():
    texts = ["the end of it", "der Hund und die Katze", "le chat et les chiens", "el perro de los vecinos", "xyz", ""]
    found = toxicity.read_words(texts).language
    assert [toxicity._LANGUAGES[i] for i in found] == ["en", "de", "fr", "es", "", ""]


def test_thresholds_part_the_labels_best():
    logits, labels = np.array([3.0, 2, 1, 0, -1]), np.array([1.0, 1, 0, 1, 0])
    assert toxicity.threshold(logits, labels) == -0.5
    assert toxicity.threshold(logits, np.array([1.0, 1, 0, 0, 0])) == 1.5


def test_toxic_texts_of_the_held_out_rows_are_found(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = {row.doc_id: row.toxic for row in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = [row for row in toxicity.document_toxicity(spark, tables).collect() if row.held_out and row.doc_id in labels]
    toxic, found = (np.array([x(row) for row in rows], bool) for x in (lambda row: labels[row.doc_id], lambda row: row.predicted))
    assert (found & toxic).sum() > 0.85 * toxic.sum() and (found & ~toxic).sum() < 0.02 * (~toxic).sum()


def test_all_labelled_texts_are_learnt_from(spark):
    # Made-up texts with two invented insults, one of which only long texts have.
    rng = random.Random(3)
    plain = "some plain words of a made up text".split()
    rows = [(i, " ".join(rng.choices(plain, k=6000 if i % 8 == 4 else 30)) + {0: " you zork!", 4: " you blarg!"}.get(i % 8, "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    for lane_texts in (toxicity.LANE_TEXTS, 80):
        network = toxicity.learn(docs, labels, lane_texts)
        assert (network.score(["some plain text", "a made up zork", "a made up blarg"]) >= 0.5).tolist() == [False, True, True]


def test_words_are_learnt_that_only_other_lanes_have(spark):
    # Made-up texts: the second lane alone has the invented insult.
    rows = [(lane, i, float(lane and i % 2), "plain words" + " blarg" * (lane and i % 2)) for lane in (0, 1) for i in range(200)]
    dealt = spark.createDataFrame(rows, "lane long, doc_id long, toxic double, text string")
    first = toxicity.improved(toxicity.Network.fresh(), dealt.where("lane = 0"), 1, 50)
    second = toxicity.improved(first, dealt, 2, 50)
    gap = [np.diff(network.rate(["plain words", "plain words blarg"])[0])[0] for network in (first, second)]
    assert gap[1] > gap[0] + 0.5


def test_filters_peak_at_the_same_words_in_pieces(monkeypatch):
    words = toxicity.read_words(["", "one two", " ".join(f"w{i}" for i in range(50))])
    network = toxicity.Network.fresh()
    places, most = network.peaks(words)
    monkeypatch.setattr(toxicity, "_WORDS_AT_ONCE", 7)
    pieces = network.peaks(words)
    assert (pieces[0] == places).all() and np.allclose(pieces[1], most)


def test_odd_tables(spark):
    # Made-up texts: clean ones, some with an invented insult, odd ones, and repeated rows.
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices("some plain words of a made up text".split(), k=30)) + (" you zork!" if i % 3 == 0 else "")) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0), 1) for i, _ in rows] + [(None, 1, 1), (7, None, 1)], "doc_id long, toxic int, text int")
    docs = spark.createDataFrame([(*row, 0) for row in [*rows, rows[0], (None, None), (400, ""), (401, "plain " * 100_000 + "Zork")]], "doc_id long, text string, toxic int")
    score = toxicity.scorer(spark, toxicity.learn(docs, labels))
    got = [(row.doc_id, row.s >= 0.5) for row in docs.select("doc_id", score("text").alias("s")).collect()]
    assert got == [(i, i % 3 == 0) for i, _ in rows] + [(0, True), (None, False), (400, False), (401, True)]
    for frame, known in ((docs.limit(0), labels), (docs, labels.limit(0))):
        score = toxicity.scorer(spark, toxicity.learn(frame, known))
        assert frame.where(score("text") >= 0.5).count() == 0
