"""Importance resampling against its definition, on rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from adlake.llm import importance

SCHEMA = "doc_id long, text string, score string, fits int"


def _features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return words + [b" ".join(pair) for pair in zip(words, words[1:], strict=False)]


def _bucket(feature):
    return zlib.crc32(feature) % 10_000


def test_checksums_are_those_of_zlib():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 5000, dtype=np.uint8)
    starts = rng.integers(0, 4000, 400)
    ends = np.minimum(starts + rng.choice([1, 3, 4, 63, 64, 65, 128, 129, 1000], 400), len(data))
    expected = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
    assert importance.checksums(data, starts, ends).tolist() == expected


def test_features_are_words_and_pairs():
    rng = random.Random(2)
    texts = ["", "one", "A b  C", "É ünï 12,x", "x" * 63 + " " + "y" * 64 + " " + "z" * 65, "..", "a " * 50]
    texts += ["".join(rng.choices("ab cd.E", k=rng.randrange(300))) for _ in range(40)]
    buckets, owner = importance.features([text.encode() for text in texts])
    expected = Counter((i, _bucket(feature)) for i, text in enumerate(texts) for feature in _features(text))
    assert Counter(zip(owner.tolist(), buckets.tolist(), strict=True)) == expected


def _expected(docs, target, percent):
    documents = Counter(_bucket(f) for _, text in docs for f in _features(text))
    wanted = Counter(_bucket(f) for text in target for f in _features(text))
    s_all, t_all = documents.total() + 10_000, wanted.total() + 10_000
    rows = []
    for doc_id, text in docs:
        found = _features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((documents[b] + 1) * t_all))) for b in map(_bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((row for row in rows if row[1] >= 39), key=lambda row: (-row[3], -1 if row[0] is None else row[0]))
    ranks = {row: i + 1 for i, row in enumerate(fit[: percent * len(fit) // 100])}
    return {(*row, ranks.get(row)) for row in rows}


def test_resampling_against_its_definition(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    docs = [(i, " ".join(rng.choices(words[: 60 + i], k=rng.randrange(5, 60)))) for i in range(120)]
    docs += [(None, " ".join(words[:30])), (200, None), (201, ""), (202, "Ünï " * 5000), (203, "nineteen " * 19), (204, "z" * 3000)]
    target = [" ".join(rng.choices(words[:40], k=50)) for _ in range(10)] + [None, ""]
    frame = spark.createDataFrame([(*row, "clash", 1) for row in docs], SCHEMA).repartition(3)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    for percent in (25, 100):
        got = importance.resample(frame, wanted, percent).collect()
        assert len(got) == len(docs)
        assert {tuple(row) for row in got} == _expected(docs, target, percent)


def test_likely_documents_are_drawn_more_often(spark):
    rng = random.Random(4)
    near, far = ([f"{letter}{i}" for i in range(50)] for letter in "nf")
    docs = [(i, " ".join(rng.choices(near if i % 2 else far, k=40))) for i in range(400)]
    target = [(" ".join(rng.choices(near, k=40)),) for _ in range(50)]
    got = importance.resample(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(target, "text string"))
    drawn = [row.doc_id % 2 for row in got.where("rank is not null").collect()]
    assert len(drawn) == 100 and np.mean(drawn) > 0.8


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 30)] * 8 + [(2, "other " * 30)] * 4, "doc_id long, text string")
    target = docs.select("text").limit(0)
    ranks = sorted(row["rank"] for row in importance.resample(docs, target).collect() if row["rank"])
    assert ranks == [1, 2, 3]
    assert importance.resample(docs.limit(0), docs).count() == 0
