"""The corpus operators against brute force and exact round trips, on small rows made up here."""

from __future__ import annotations

import collections
import functools
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import remove_copies
from tillroll.llm import jaccard_join
from tillroll.llm.chat_format import conversation_digests, format_conversations, read_turns
from tillroll.llm.chat_template import TemplateError, compile_template, parse
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.jaccard_join import Similarity, join_region, near_duplicates
from tillroll.llm.language_model import score_texts
from tillroll.llm.mixing import mix_sources
from tillroll.llm.packing import pack_documents
from tillroll.llm.toxicity import score_toxicity
from tillroll.llm.url_filter import judge_urls
from tillroll.llm.vector_search import top_matches
from tillroll.llm.warc import derive, derived_records

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, near copies, nulls, blanks and one very long text."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(60)]
    for i in range(0, 40, 2):
        words = rows[i].split(" ")
        words[draw.randrange(len(words))] = "Changed"
        rows.append(" ".join(words))
    rows += [rows[0], rows[0], rows[1].upper(), None, None, "", " \t\n", "one", "one two", " ".join(draw.choices(vocabulary, k=40000))]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("a", "b", None)[i % 3], "clash", -1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, _text string, score int").repartition(3)


def words_of(text):
    return WORD.findall((text or "").lower())


def test_exact_duplicates(docs, texts):
    groups = collections.defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert found == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_a_text_stays_when_its_id_also_stands_on_a_copy(spark):
    table = spark.createDataFrame([(5, "x"), (9, "x"), (5, "y"), (7, "z"), (7, "z")], "doc_id long, text string")
    assert sorted(map(tuple, remove_copies(spark, table, "").collect())) == [(5, "y"), (7, "z"), (9, "x")]


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)])
def test_near_duplicates(docs, texts, similarity):
    sets = {}
    for i, t in texts:
        w = words_of(t)
        sets[i] = {tuple(w[j:j + similarity.words]) for j in range(max(1, len(w) - similarity.words + 1))} if w else set()
    group = {i: i for i in sets}
    for i, j in itertools.combinations(sets, 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= similarity.percent * len(sets[i] | sets[j]) and sets[j]:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, similarity).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("region", [2048, 16])
def test_every_link_is_counted_once(spark, monkeypatch, region):
    monkeypatch.setattr(jaccard_join, "REGION", region)
    draw, similarity = random.Random(8), Similarity(2, 80)
    rows = []
    for group in range(3):
        words = [f"g{group}w{i}" for i in range(60)]
        for _ in range(40):
            changed = {draw.randrange(60) for _ in range(draw.randint(0, 5))}
            rows.append(" ".join("new" + str(draw.random()) if i in changed else w for i, w in enumerate(words)))
    rows += rows[:5] + [None, ""]
    sets = [set(itertools.pairwise(words_of(t))) for t in rows]
    expected = {i: sum(i != j and bool(a) and 100 * len(a & b) >= 80 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = near_duplicates(table, similarity, count_links=True).collect()
    assert {r.doc_id: r.n_links for r in found} == expected and len(found) == len(rows)


def test_regions_with_many_close_sets_are_joined_exactly():
    draw, similarity = np.random.default_rng(3), Similarity(3, 80)
    centres = [draw.integers(0, 1 << 60, 60) for _ in range(6)]
    sets = [np.unique(np.where(draw.random(60) < 0.12, draw.integers(0, 1 << 60, 60), centres[i % 6])).astype(np.uint64) for i in range(150)]
    expected = np.arange(len(sets))
    for i, j in itertools.combinations(range(len(sets)), 2):
        shared = len(np.intersect1d(sets[i], sets[j]))
        if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
            expected[np.isin(expected, [expected[i], expected[j]])] = min(expected[i], expected[j])
    assert (join_region(sets, similarity) == expected).all()


def test_word_model_and_byte_model(docs, texts):
    training = F.col("doc_id") % 4 != 0
    counts = collections.Counter(w for i, t in texts if i % 4 for w in [*words_of(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in score_texts(docs, training).collect():
        tokens = [*words_of(dict(texts)[r.doc_id]), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0 and math.isfinite(r.score)


@pytest.mark.parametrize("common_runs", [1 << 23, 2000, 1])
def test_byte_model_equals_counting_by_dictionary(docs, texts, common_runs):
    def runs(text):
        data = b"\xff" * 5 + re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode() + b"\xff"
        return [data[i: i + 6] for i in range(len(data) - 5)]

    counts = {5: collections.Counter(run for i, t in texts if i % 4 for run in runs(t))}
    for order in (0, 1, 2):
        counts[order] = collections.Counter(run[5 - order:] for run in counts[5])
    after = {order: collections.defaultdict(dict) for order in counts}
    for order, found in counts.items():
        for run, n in found.items():
            after[order][run[:-1]][run[-1]] = n
    lower = {5: 2, 2: 1, 1: 0}

    @functools.cache
    def share(order, context, byte):
        if order is None:
            return 1 / 256
        seen, below = after[order].get(context), lower.get(order)
        shorter = lambda b: share(below, context[len(context) - (below or 0):], b)
        if not seen:
            return shorter(byte)
        if byte in seen:
            return (seen[byte] - 0.25) / sum(seen.values())
        return 0.25 * len(seen) / sum(seen.values()) * shorter(byte) / (1 - sum(shorter(b) for b in seen))

    assert sum(share(5, b" w12 "[:5], b) for b in range(256)) == pytest.approx(1)
    for r in score_texts(docs, F.col("doc_id") % 4 != 0, common_runs=common_runs, common_words=common_runs).collect():
        assert r.score == pytest.approx(sum(math.log10(share(5, run[:-1], run[-1])) for run in runs(dict(texts)[r.doc_id])), rel=1e-4)


def test_toxicity_separates_marked_words(spark):
    draw = random.Random(1)
    clean = [f"plain{i}" for i in range(80)]
    rows = []
    for i in range(300):
        words = draw.choices(clean, k=30)
        if i % 5 == 0:
            words[draw.randrange(30)] = "nastyword"  # made up: the only sign of a toxic text
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None), (902, "é nastyword", None)], "doc_id long, text string, toxic int")
    labels = table.filter("doc_id % 3 <> 0").select("doc_id", "toxic")
    found = {r.doc_id: r for r in score_toxicity(table.drop("toxic"), labels).collect()}
    assert all(found[i].predicted == toxic for i, _, toxic in rows)
    assert found[900].predicted == found[901].predicted == 0 and not found[900].spans
    assert [(s.start, s.end) for s in found[902].spans] == [(2, 11)]


def test_mix_reaches_targets(spark):
    rows = [(i, ("a", "b", "c", None)[min(i % 7, 3)], 1 + i % 9) for i in range(4000)] + [(5000, "empty", None)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size int")).join(
        spark.createDataFrame(rows, "doc_id long, source string, s int"), "doc_id").collect()
    taken, target = collections.Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size and r.target <= 3 * r.source_size
    assert len(found) == len(rows) and all(abs(taken[s] - target[s]) <= 9 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r[2] or 0 for r in rows))


def test_packing_keeps_everything_and_conflicts_apart(spark):
    rows = [(i, "hot" if i % 3 else None, (i * 37) % 90, i % 50) for i in range(1000)] + [(2000, "x", 250, None), (2001, None, None, 1)]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, source string, size int, cluster int"),
                           capacity=100, per_source=3, group_pieces=400).collect()
    cluster, source, size = ({r[0]: r[k] for r in rows} for k in (3, 1, 2))
    packs, words = collections.defaultdict(list), collections.Counter()
    for r in found:
        packs[r.pack_id].append(r)
        words[r.doc_id] += r.words
    assert {i: words[i] for i in size} == {i: n or 0 for i, n in size.items()}
    for pieces in packs.values():
        own = [cluster[p.doc_id] if cluster[p.doc_id] is not None else ("own", p.doc_id) for p in pieces]
        assert len(set(own)) == len(own) and sum(p.words for p in pieces) == pieces[0].pack_words <= 100
        assert max(collections.Counter(source[p.doc_id] for p in pieces).values()) <= 3


def test_top_matches(spark):
    draw = random.Random(2)
    rows = [(i, [draw.gauss(0, 1) for _ in range(40)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(9)] + [(400, None), (401, [None] * 40), (402, [math.nan] * 40), (403, [math.inf] * 40)]
    found = top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0,
                        candidate_block=100, query_block=7).collect()
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows[:309]}
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        order = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(order)}
    assert {tuple(r) for r in found} == expected


def test_url_rules_and_templates(spark):
    urls = {1: "http://A.Example.com/en/1?x", 2: "https://www.example.com/en/2", 3: "http://b.net/es/3", 4: "http://b.net/de/4",
            5: None, 6: "no scheme", 7: "http://com/", 8: "http://x.com?q"}
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(
        spark.createDataFrame(list(urls.items()), "page_id long, url string")).collect()}
    assert found[1] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert found[2] == ("www.example.com", "/en/2", "www.example.com/en/", "allow")
    assert found[3] == ("b.net", "/es/3", "net/es/", "block") and found[4][2:] == (None, "allow")
    assert found[5] == found[6] == ("", "", None, "allow") and found[7][2] == "com/" and found[8][:3] == ("x.com", "", None)


def test_url_templates_learn_from_other_hosts_and_whole_paths(spark):
    rules = (("block", "a.com", "/x/y/z/bad/"), ("allow", "a.com", "/x/y/z/good/"))
    urls = [f"http://{host}/x/y/z/{kind}/{i}" for host in ("a.com", "b.org") for kind in ("bad", "good") for i in range(60)]
    urls.append("http://c.org" + "/deep" * 300)
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules=rules).collect()
    assert len(found) == len(urls)
    assert {(r.host, r.template, r.verdict) for r in found} == {
        ("a.com", "/x/y/z/bad/*", "block"), ("a.com", "/x/y/z/good/*", "allow"), ("b.org", "/x/y/z/bad/*", "block"),
        ("b.org", "/x/y/z/good/*", "allow"), ("c.org", "/*" * 300, "allow")}


def test_chat_round_trip(spark):
    # Made-up turns that contain the template's own control strings.
    turns = [(1, 0, "user", r"\### <turn x>hi</turn>"), (1, 1, "assistant", "a\\<\n</turn>"), (1, 2, None, None), (2, 5, "assistant", "é")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in formatted.collect()}
    assert read_turns(found[1].formatted) == [(r or "", t or "") for _, _, r, t in turns[:3]]
    digest = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest() and digest[2].loss_chars == 1


def test_template_folds_constants_and_refuses_others():
    assert parse('a{{ "b" + "c" }}{% if "x" == "x" %}d{% else %}{{ y }}{% endif %}') == [("text", "abcd")]
    assert compile_template("{% for t in ts %}{{ t.a | upper }}{% endfor %}")({"ts": [{"a": "x"}, {"a": "y"}]}) == ("XY", [])
    for wrong in ("{{ a() }}", "{{ a.b.c }}", "{% if a %}", "{% import os %}", "{{ a | eval }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)


def test_warc_derivatives(spark):
    # A made-up response record.
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><p>a &amp; b<p><a href='/x'>c</a><script>no</script>"
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://e/\r\nContent-Length: "
              + str(len(page)).encode() + b"\r\n\r\n" + page + b"\r\n\r\n")
    found = derived_records(spark.createDataFrame([(1, record), (2, None), (3, b"junk")], "page_id long, record binary")).collect()
    assert [(r.page_id, r.warc_type, r.refers_to) for r in found] == [(1, "metadata", "<urn:uuid:1>"), (1, "conversion", "<urn:uuid:1>")]
    assert "outlink: /x" in found[0].content and found[1].content == "T\na & b\nc"


def test_warc_headers_are_all_kept_in_any_case():
    # A made-up response record.
    page = b"HTTP/1.1 200 OK\r\nset-cookie: a=1\r\nSet-Cookie: b=2\r\nServer: caf\xe9\r\n folded\r\n\r\n<p>x"
    record = (b"WARC/1.1\r\nwarc-type: response\r\nwarc-record-id: <urn:uuid:1>\r\nWARC-IP-Address: 192.0.2.1\r\n"
              b"WARC-Payload-Digest: sha1:P\r\nWARC-Concurrent-To: <a>\r\nWARC-Concurrent-To: <b>\r\n\r\n" + page + b"\r\n\r\n")
    metadata, conversion = derive(record)
    lines = metadata[9].split("\r\n")
    assert [line for line in lines if line.startswith("source-header: ")] == [
        "source-header: warc-type: response", "source-header: warc-record-id: <urn:uuid:1>", "source-header: WARC-IP-Address: 192.0.2.1",
        "source-header: WARC-Payload-Digest: sha1:P", "source-header: WARC-Concurrent-To: <a>", "source-header: WARC-Concurrent-To: <b>"]
    assert [line for line in lines if line.startswith("http-header: ")] == [
        "http-header: set-cookie: a=1", "http-header: Set-Cookie: b=2", "http-header: Server: caf\u00e9 folded"]
    assert metadata[0] == "<urn:uuid:1>" and conversion[9] == "x"


def test_empty_tables(docs):
    none = docs.limit(0)
    labels = none.select("doc_id", F.lit(1).alias("toxic"))
    for result in (exact_duplicates(none), near_duplicates(none), score_texts(none, F.lit(True)), score_toxicity(none, labels),
                   mix_sources(none.withColumn("size", F.lit(1))), pack_documents(none.withColumn("size", F.lit(1)).withColumn("cluster", F.lit(1))),
                   judge_urls(none, "doc_id", "text"), top_matches(none.withColumn("v", F.array(F.lit(1.0))), F.lit(True), "doc_id", "v")):
        assert result.count() == 0
