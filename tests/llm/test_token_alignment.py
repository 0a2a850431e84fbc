"""Aligned tokens of two tokenizers against a comparison of all ends, on small texts made up here."""

import collections
import hashlib
import os
import random
import tracemalloc
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillroll.llm.token_alignment import align_tokenizers, aligned_stretches, byte_level_tokenizer, known_links, piece_tokenizer

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def common_ends(left, right):
    places = [{end: i for i, end in enumerate(ends, 1)} for ends in (left, right)]
    return [(places[0][end], places[1][end]) for end in sorted(places[0].keys() & places[1].keys())]


def aligned_ends(left, right):
    return [(i - back, j - back) for i, j, groups in aligned_stretches(left, right) for back in reversed(range(groups))]


def test_run_skipping_finds_every_common_end():
    draw = random.Random(4)
    for size in (1, 2, 3, 10, 50, 400):
        for share in (0.1, 0.5, 0.9, 1.0):
            cuts = range(1, size)
            left, right = (sorted({size, *(c for c in cuts if draw.random() < share)}) for _ in range(2))
            assert aligned_ends(left, right) == common_ends(left, right)
    assert aligned_ends(list(range(1, 1000)), list(range(1, 1000))) == [(i, i) for i in range(1, 1000)]


@pytest.mark.parametrize("common_share", [1 << 20, 200, 1])
def test_alignment_equals_brute_force(spark, common_share):
    texts = ["The cat sat on the mat.", "the  unbelievable\tnaïveté of 日本語 \U0001f600!\n\n", "<|endoftext|> <s> </s> <unk> <0x41>",
             "a ▁ mark that a piece vocabulary writes for a space", None, "", " ", "x" * 3000, "The cat sat on the mat. " * 2000,
             "12345 67.89 \x00 \r\n", "a" + " " * 1200000 + "b", "The cat sat on the mat."]
    rows = [*enumerate(texts), (0, "the same id again"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 5, 6) for i, t in rows], "doc_id long, text string, links int, _row int").repartition(3)
    left_model = Tokenizer.from_file(FILES[0])
    left_model.encode_special_tokens = True
    (_, left_bytes), (right_model, right_bytes) = byte_level_tokenizer(FILES[0]), piece_tokenizer(FILES[1])
    counts, found = collections.Counter(), []
    for i, text in rows:
        a = left_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = right_model.encode(text) if text else []
        if not text or any(b"".join(held[t] for t in ids) != f" {text}".encode() for held, ids in ((left_bytes, a), (right_bytes, b))):
            found.append((i, 0, 0, [], []))
            continue
        ends = common_ends(*[list(accumulate(len(held[t]) for t in ids)) for held, ids in ((left_bytes, a), (right_bytes, b))])
        starts = [(0, 0), *ends]
        groups = [",".join(map(str, a[s:i])) + "|" + ",".join(map(str, b[t:j])) for (s, t), (i, j) in zip(starts, ends)]
        links = [(a[i - 1], b[j - 1]) for i, j in ends]
        counts.update(links)
        found.append((i, len(a), len(b), groups, links))
    highest = collections.Counter()
    for (_, piece), n in counts.items():
        highest[piece] = max(highest[piece], n)
    expected = [(i, a, b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
                 hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, a, b, groups, links in found]
    assert [e[1] for e in expected[:6]].count(0) == 3  # null, empty, and the text whose mark turns into a space
    got = align_tokenizers(docs, *FILES, common_share=common_share)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_no_texts(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
    blank = align_tokenizers(spark.createDataFrame([(1, None)], "doc_id long, text string"), *FILES).collect()
    assert list(map(tuple, blank)) == [(1, 0, 0, 0, 0, 0, 0, "")]


def test_link_lookup_memory_does_not_grow_with_the_batch():
    rows, per_row = 5000, 300
    links = np.arange(rows * per_row) % 1000
    batch = pa.RecordBatch.from_arrays([pa.array(range(rows)), pa.ListArray.from_arrays(
        pa.array(range(0, rows * per_row + 1, per_row), pa.int32()), pa.array(links))], names=["_row", "links"])
    known = np.arange(0, 1000, 2)
    tracemalloc.start()
    try:
        sums = [(r, b, n, len(rest)) for part in known_links(batch, known, known + 1, np.ones(500, np.int64))
                for r, b, n, rest in zip(*[part.column(i).to_pylist() for i in range(4)])]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected = np.where(links % 2 == 0, links + 1, 0).reshape(rows, per_row).sum(axis=1).tolist()
    assert sums == [(r, per_row // 2, total, per_row // 2) for r, total in enumerate(expected)]
    assert peak < links.nbytes / 2
