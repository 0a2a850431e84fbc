"""Fingerprints that add up over paragraphs, on small texts made up here."""

import collections
import random

from tillroll.llm.fingerprints import fingerprint, likeness, revised


def words(draw, n):
    return " ".join(draw.choices([f"w{i}" for i in range(5000)], k=n))


def test_equal_exactly_when_the_paragraphs_are(spark):
    draw = random.Random(8)
    texts = [None, "", "\n", "\n\n", "a", "a\n", "\na", "a b", "a  b", "A b", "b\na", "a\nb", "a\na\nb", "a\nb\nb", "x " * 300000]
    for _ in range(30):
        paragraphs = [words(draw, draw.randint(0, 30)) for _ in range(6)]
        texts += ["\n".join(paragraphs), "\n".join(draw.sample(paragraphs, 6)), "\n".join(paragraphs[:5])]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3).select("text", fingerprint("text").alias("f")).collect()
    by_paragraphs, by_print = collections.defaultdict(set), collections.defaultdict(set)
    for text, found in rows:
        paragraphs = tuple(sorted((text or "").split("\n")))
        by_paragraphs[paragraphs].add(found)
        by_print[found].add(paragraphs)
    assert all(len(x) == 1 for x in (*by_paragraphs.values(), *by_print.values()))


def test_revision_equals_a_fresh_fingerprint(spark):
    draw = random.Random(2)
    rows = []
    for size in range(12):
        kept, removed, added = ([words(draw, 9) for _ in range(n)] for n in (size + 1, size % 4, size % 3))
        joined = lambda paragraphs: "\n".join(paragraphs) if paragraphs else None
        rows.append((joined(kept + removed), joined(removed), joined(added), joined(added + kept)))
    found = spark.createDataFrame(rows, "old string, removed string, added string, new string").select(
        revised(fingerprint("old"), "removed", "added").alias("revised"), fingerprint("new").alias("fresh")).collect()
    assert all(r.revised == r.fresh for r in found)


def test_likeness_follows_the_share_of_common_text(spark):
    draw = random.Random(6)
    rows = []
    for shared in (0, 25, 50, 75, 100):
        for _ in range(20):
            common = words(draw, 4 * shared)
            rows.append((shared / 100, *[f"{common}\n{words(draw, 400 - 4 * shared)}" for _ in range(2)]))
    rows += [(-1.0, None, "a b c"), (-2.0, "", None)]
    compared = spark.createDataFrame(rows, "share double, a string, b string").select(
        "share", likeness(fingerprint("a"), fingerprint("b")).alias("likeness"))
    found = collections.defaultdict(list)
    for share, value in compared.collect():
        found[share].append(value)
    assert found.pop(-1.0) == [0.0] and found.pop(-2.0) == [1.0] and found[1.0] == [1.0] * 20
    for share, values in found.items():
        assert abs(sum(values) / len(values) - share) < 0.08 and all(abs(v - share) < 0.35 for v in values)
    missing = spark.createDataFrame([(None, "b")], "a string, b string").select(likeness("a", fingerprint("b")).alias("x")).first()
    assert missing.x is None
