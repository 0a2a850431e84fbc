"""The importance draw against plain counting, on small rows made up here."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from tillroll.llm.resampling import gain_planes, resample, summed_gains

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score int, _id string"


def features(text, buckets, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i: i + n]).encode()) % buckets
                        for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, min_words, buckets, longest, seed):
    held = [(i, *features(t, buckets, longest)) for i, t in docs]
    here = collections.Counter(b for _, _, found in held for b in found)
    there = collections.Counter(b for t in target for b in features(t, buckets, longest)[1])
    s, t = here.total(), there.total()
    gain = [math.floor(1000 * math.log((there[b] + 1) * (s + buckets) / ((here[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = []
    for i, words, found in held:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        score = None
        if i is not None:
            h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append([i, len(found), weight, score, None, words])
    able = sorted((r for r in rows if r[5] >= min_words and r[3] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("longest, buckets", [(1, 10000), (2, 64), (3, 1000)])
def test_draw_equals_plain_counting(spark, longest, buckets):
    draw = random.Random(3)
    vocabulary = ["Élan", "ÉLAN", "x1", "the", "The", "naïve", "日本", "end.of", "it's"] + [f"w{i}" for i in range(80)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 90))) for _ in range(120)]
    texts += [texts[0], texts[0], None, "", " .\n", "the " * 70000]
    docs = [*enumerate(texts), (None, texts[1]), (2 ** 60 + 1, texts[2])]
    target = ["the end of the naïve", None, "x1 x1 w3 W4", ""]
    got = resample(spark.createDataFrame([(i, t, 1, "clash") for i, t in docs], SCHEMA).repartition(3),
                   spark.createDataFrame([(t,) for t in target], "text string"),
                   percent=30, min_words=5, buckets=buckets, longest_run=longest, seed=9)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, target, 30, 5, buckets, longest, 9)


def test_ties_go_to_the_smaller_id_and_empty_tables_give_no_rows(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    many = spark.range(20000).selectExpr("id AS doc_id", "'a b c d e f' AS text")
    drawn = resample(many, target, percent=50, min_words=1).filter("rank IS NOT NULL").orderBy("rank").collect()
    assert [r.rank for r in drawn] == list(range(1, 10001))
    assert all((-x.score, x.doc_id) < (-y.score, y.doc_id) for x, y in zip(drawn, drawn[1:]))
    assert resample(many.limit(0), target).count() == 0
    assert resample(many.limit(5), target.limit(0), min_words=1, percent=100).filter("rank IS NOT NULL").count() == 5


def test_bit_planes_give_exact_sums():
    draw = np.random.default_rng(1)
    gains = draw.integers(-30000, 30000, 100)
    rows, buckets = np.sort(draw.integers(0, 7, 5000)), draw.integers(0, 100, 5000)
    expected_sums = np.bincount(rows, weights=gains[buckets], minlength=9).astype(np.int64)
    assert (summed_gains(rows, buckets, 9, *gain_planes(gains), 100) == expected_sums).all()
    assert (summed_gains(rows, buckets, 9, *gain_planes(np.zeros(100, np.int64)), 100) == 0).all()
