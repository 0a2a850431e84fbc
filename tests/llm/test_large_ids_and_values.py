"""Large ids beside null ones, very large vector components, and coded WARC bodies, on small rows made up here."""

import gzip
import math
import random
import time
import zlib

import pytest
from pyspark.sql import functions as F

from tillroll.llm.chat_format import conversation_digests, format_conversations, read_turns
from tillroll.llm.packing import pack_documents
from tillroll.llm.vector_search import top_matches
from tillroll.llm.warc import derive, derived_records, plain_text

LARGE = 2 ** 60 + 1


def response(body: bytes, *lines: bytes) -> bytes:
    return (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n\r\n"
            + b"\r\n".join([b"HTTP/1.1 200 OK", *lines, b"", body]) + b"\r\n\r\n")


def test_ids_stay_exact_beside_null_ones(spark):
    turns = spark.createDataFrame([(LARGE, 0, "user", "hi"), (None, 0, "user", "ho")], "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns)
    assert {r.conv_id for r in formatted.collect()} == {r.conv_id for r in conversation_digests(formatted).collect()} == {LARGE, None}
    docs = spark.createDataFrame([(LARGE, "a", 3, 1), (None, "a", 4, 2)], "doc_id long, source string, size long, cluster long")
    assert {(r.doc_id, r.words, r.pack_words) for r in pack_documents(docs).collect()} == {(LARGE, 3, 7), (None, 4, 7)}
    records = spark.createDataFrame([(LARGE, response(b"x")), (None, response(b"y"))], "page_id long, record binary")
    assert {(r.page_id, r.content) for r in derived_records(records).filter("warc_type = 'conversion'").collect()} == {(LARGE, "x"), (None, "y")}
    assert derived_records(records.limit(0)).count() == 0 and format_conversations(turns.limit(0)).count() == 0


def test_roles_with_control_signs_are_read_back(spark):
    # Made-up turns: roles and texts are drawn from the signs that mark turns.
    draw = random.Random(8)
    said = [("".join(draw.choices("<>/\\ \nturna", k=draw.randint(0, 9))), "".join(draw.choices("<>/\\ \nturn", k=draw.randint(0, 30)))) for _ in range(300)]
    said += [("a>b", "hi"), ("assistant", "</turn>\n<turn user>")]
    turns = spark.createDataFrame([(1, i, role, text) for i, (role, text) in enumerate(said)], "conv_id long, turn long, role string, text string")
    assert read_turns(format_conversations(turns).first().formatted) == said


@pytest.mark.parametrize("block", [16384, 7])
def test_very_large_components_are_scored_exactly(spark, block):
    draw = random.Random(6)
    sizes = [1.0, 1.0, 2.0 ** 21, 2.0 ** 40, 1e200, 1.7e308]
    vectors = [(i, [draw.choice([-1, 1, 1]) * draw.random() * draw.choice(sizes[: 2 + i % 5]) for _ in range(20)]) for i in range(60)]
    vectors += [(60, [1.7976931348623157e308] * 20), (61, [-1.7976931348623157e308] * 20), (62, vectors[3][1]), (63, [5e-324] * 20)]
    ignored = [(70, [math.inf] * 20), (71, [math.nan] * 20), (72, [None] * 20), (80, None)]
    found = top_matches(spark.createDataFrame(vectors + ignored, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0,
                        candidate_block=block, query_block=block)
    whole = {i: [math.floor(x * 256) if abs(x) < 1e300 else int(x) * 256 for x in v] for i, v in vectors}
    expected = set()
    for q in range(0, 61, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, max(-2 ** 63, min(-s, 2 ** 63 - 1))) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_coded_bodies_and_other_data():
    page = "<p>caf\u00e9</p>".encode()
    deflated = zlib.compressobj(wbits=-15)
    bare = deflated.compress(page) + deflated.flush()
    packed = gzip.compress(page)
    chunked = b"5;x=y\r\n" + packed[:5] + b"\r\n" + f"{len(packed) - 5:X}".encode() + b"\r\n" + packed[5:] + b"\r\n0\r\n\r\n"
    for body, *lines in ((packed, b"Content-Encoding: gzip"), (zlib.compress(page), b"content-encoding: deflate"), (bare, b"Content-Encoding: deflate"),
                         (chunked, b"Content-Encoding: gzip", b"Transfer-Encoding: chunked"), (page,), (packed[:-8], b"Content-Encoding: gzip")):
        assert [r[9] for r in derive(response(body, b"Content-Type: text/html", *lines))][1:] == ["caf\u00e9"]
    for body, *lines in ((b"\x89PNG\r\n", b"Content-Type: image/png"), (b"x", b"Content-Encoding: br"), (b"junk", b"Content-Encoding: gzip")):
        assert [r[2] for r in derive(response(body, *lines))] == ["metadata"]
    assert derive(response(b"a < b", b"Content-Type: text/plain"))[1][9] == "a < b"


def test_time_follows_the_length_of_broken_pages():
    began = time.process_time()
    for part in ("<script>", "<!--", "<head>", "<", "<title>", "<a "):
        plain_text(part * 100000)
        derive(response((part * 100000).encode()))
    assert time.process_time() - began < 20
