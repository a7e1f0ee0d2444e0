"""Importance resampling against plain Python; all texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from airlens.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcXYé1日", k=rng.randint(1, 9))) for _ in range(200)]
    texts = [rng.choice(" -_\n").join(rng.choices(words, k=rng.randint(15, 60))) for _ in range(60)]
    return [None, "", " .,", "one", "two words", "w" * 3000 + " x", " nbsp ", *texts, texts[0], texts[0]]


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % resampling.BUCKETS for run in runs]


@pytest.mark.parametrize("dictionary, piece", [(0, 1 << 20), (300, 500), (1 << 20, 2000)])
def test_draw_equals_plain_loops(spark, monkeypatch, dictionary, piece):
    monkeypatch.setattr(resampling, "DICTIONARY_BYTES", dictionary)
    monkeypatch.setattr(resampling, "SLICE_BYTES", piece)
    texts, target = made_up_texts(), made_up_texts()[10:20]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, score string, n long")
    wanted = spark.createDataFrame([(t,) for t in [*target, None]], "text string")
    rows = {row["doc_id"]: row for row in resampling.resample(docs.repartition(3), wanted, pct=20).collect()}

    found = [features(t) for t in texts]
    source = Counter(b for _, buckets in found for b in buckets)
    aim = Counter(b for t in target for b in features(t)[1])
    s, t = sum(source.values()) + 10000, sum(aim.values()) + 10000
    gains = [math.floor(1000 * math.log((aim[b] + 1) * s / ((source[b] + 1) * t))) for b in range(10000)]
    scores = {}
    for i, (_, buckets) in enumerate(found):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in buckets)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        assert (rows[i]["n_features"], rows[i]["weight"], rows[i]["score"]) == (len(buckets), weight, scores[i])
    eligible = sorted((i for i, (n, _) in enumerate(found) if n >= 20), key=lambda i: (-scores[i], i))
    ranks = {i: place + 1 for place, i in enumerate(eligible[: len(eligible) * 20 // 100])}
    assert len(ranks) > 5 and {i: row["rank"] for i, row in rows.items()} == {i: ranks.get(i) for i in rows}


def test_crc_of_joined_strings():
    parts = [b"", b"a", b"words", bytes(range(256)) * 300]
    left = np.array([zlib.crc32(a) for a in parts for _ in parts], dtype=np.uint32)
    right = np.array([zlib.crc32(b) for _ in parts for b in parts], dtype=np.uint32)
    joined = resampling.joined_crc(left, right, np.array([len(b) for _ in parts for b in parts]))
    assert joined.tolist() == [zlib.crc32(a + b) for a in parts for b in parts]


def test_empty_tables_and_missing_keys(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "word " * 30), (None, "word " * 30), (1, None)], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    rows = resampling.resample(some, none, pct=50).collect()
    assert sorted((row["rank"] or 0) for row in rows) == [0, 0, 1]
