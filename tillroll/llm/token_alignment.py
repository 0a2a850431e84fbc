"""Aligning the tokens that two tokenizers cut a text into, and how usual each alignment is in a corpus."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm.common import written

COMMON_SHARE = 1 << 20
TEXTS_AT_ONCE = 64
# How byte-level tokenizers split a text before merging: endings, words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_GAP = re.compile(r"\s{100000}")


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for characters from 256 on, in order.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in visible]
    return {**{chr(b): b for b in visible}, **{chr(256 + i): b for i, b in enumerate(others)}}


@functools.cache
def byte_level_tokenizer(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The encoder of a byte-level tokenizer file, and the bytes of each token.

    Such a file's merges are ranked by id, so tiktoken gives the same tokens several times faster. Only
    its splitting pattern fails on extremely long white space; texts with such go through the file's own library.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    code = byte_characters()
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    spelled = [bytes(code[c] for c in t) if all(c in code for c in t) else t.encode() for t in tokens]
    special = tokenizer.get_added_tokens_decoder()
    ranks = {token: i for i, token in enumerate(spelled) if i not in special}
    quick = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if LONG_GAP.search(text):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return quick.encode_ordinary(text)

    return encode, spelled


@functools.cache
def piece_tokenizer(path: str) -> tuple[SentencePieceProcessor, list[bytes]]:
    """A sentence-piece tokenizer from its file, and the bytes of each piece."""
    model = SentencePieceProcessor(model_file=path)
    return model, [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
                   else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())]


def aligned_stretches(left: list[int], right: list[int]) -> list[tuple[int, int, int]]:
    """Cut two token sequences into stretches that cover the same bytes, as (left end, right end, groups).

    ``left`` and ``right`` hold the byte offsets at which tokens end, rising to the same last one. The ends of a
    stretch are the token counts up to it. Where tokens match one to one, their ends agree at a constant shift
    between the two positions: such a run is compared in doubling steps, then in halving ones, and taken whole as
    many groups. Behind it lies a single irregular group, the shortest that ends together. It is closed by advancing
    whichever side ends first, and that sets the new shift.
    """
    stretches = []
    i = j = 0
    while i < len(left):
        start, step = i, 1
        while i < len(left) and left[i: i + step] == right[j: j + step]:
            i, j, step = i + step, j + step, step * 2
        if i >= len(left):
            stretches.append((len(left), len(right), len(left) - start))
            break
        while step > 1:
            step //= 2
            if left[i: i + step] == right[j: j + step]:
                i, j = i + step, j + step
        if i > start:
            stretches.append((i, j, i - start))
        end, other = left[i], right[j]
        while end != other:
            if end < other:
                i += 1
                end = left[i]
            else:
                j += 1
                other = right[j]
        i, j = i + 1, j + 1
        stretches.append((i, j, 1))
    return stretches


@functools.cache
def id_spellings(size: int) -> pa.Array:
    """Every id below ``size`` as text, four times over: before a comma, a bar, a semicolon and nothing."""
    return pa.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(size)], pa.string())


def spelled_groups(left: np.ndarray, right: np.ndarray, ends: tuple[np.ndarray, np.ndarray], counts: np.ndarray, size: int) -> pa.Array:
    """The groups of several texts in writing, one string per text.

    Ids are joined by commas, a group's two sides by a bar and groups by semicolons. The texts' tokens lie one behind
    another; ``ends`` has the token counts up to each group's end, ``counts`` the number of groups of each text.
    """
    before = [np.append(0, side)[:-1] for side in ends]
    signs = [np.zeros(len(ids), dtype=np.int64) for ids in (left, right)]
    signs[0][ends[0] - 1] = 1
    signs[1][ends[1] - 1] = 2
    upto = np.cumsum(counts)
    left_end, right_end = (np.append(0, side)[upto] for side in ends)
    signs[1][right_end[counts > 0] - 1] = 3
    spelling = np.empty(len(left) + len(right), dtype=np.int64)
    spelling[np.arange(len(left)) + np.repeat(before[1], ends[0] - before[0])] = left + size * signs[0]
    spelling[np.arange(len(right)) + np.repeat(ends[0], ends[1] - before[1])] = right + size * signs[1]
    written_out = id_spellings(size).take(pa.array(spelling))
    _, offsets, data = written_out.buffers()
    places = np.frombuffer(offsets, dtype=np.int32, count=len(written_out) + 1)[np.append(0, left_end + right_end)]
    return pa.StringArray.from_buffers(len(counts), pa.py_buffer(places), data)


def align_texts(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize each text both ways and align the tokens.

    Returns ``_id``, ``n_a``, ``n_b``, ``groups`` (as ``spelled_groups`` writes them), ``n_groups`` and ``links``, one
    number per pair of tokens ending together: the byte-level id times the size of the piece vocabulary plus the
    piece's id. Texts that are null or empty, or that a tokenizer does not give back byte for byte, have no tokens.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode, a_bytes), (pieces, b_bytes) = byte_level_tokenizer(byte_level_file), piece_tokenizer(piece_file)
        a_size, b_size = (np.array([len(t) for t in spelled]) for spelled in (a_bytes, b_bytes))
        for whole in batches:
            for start in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                texts, stretches, tokens, at = [[np.zeros(0, np.int64)] * 2], [(0, 0, 0)], [], (0, 0)
                for text in batch.column(1).to_pylist():
                    spaced, plain = b" " + (text or b""), (text or b"").decode("utf-8", "replace")
                    a, b = encode(" " + plain), pieces.encode(plain, num_threads=1)
                    if not text or b"".join([a_bytes[t] for t in a]) != spaced or b"".join([b_bytes[t] for t in b]) != spaced:
                        tokens.append((0, 0, 0))
                        continue
                    texts.append([np.array(a), np.array(b)])
                    found = aligned_stretches(*[np.cumsum(size[ids]).tolist() for size, ids in zip((a_size, b_size), texts[-1])])
                    stretches += [(i + at[0], j + at[1], n) for i, j, n in found]
                    at = at[0] + len(a), at[1] + len(b)
                    tokens.append((len(a), len(b), sum([n for _, _, n in found])))
                ids = [np.concatenate(side) for side in zip(*texts)]
                *last, groups = np.array(stretches, dtype=np.int64).T
                back = np.repeat(np.cumsum(groups), groups) - np.arange(1, groups.sum() + 1)
                ends = tuple(np.repeat(side, groups) - back for side in last)
                n_a, n_b, counts = np.array(tokens, dtype=np.int64).T
                links = pa.array(ids[0][ends[0] - 1] * len(b_size) + ids[1][ends[1] - 1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n_a), pa.array(n_b), spelled_groups(*ids, ends, counts, max(len(a_size), len(b_size))),
                     pa.array(counts), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), links)],
                    names=["_id", "n_a", "n_b", "groups", "n_groups", "links"])

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(aligned, f"_id {kind}, n_a long, n_b long, groups string, n_groups long, links array<long>")


def link_counts(aligned: DataFrame, right_size: int) -> DataFrame:
    """How many links of the corpus hold each pair of ids, and whether no other pair of the piece has more."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    same_piece = Window.partitionBy(F.col("link") % right_size)
    return counts.withColumn("best", (F.col("n") == F.max("n").over(same_piece)).cast("long"))


def known_links(rows: pa.RecordBatch, known: np.ndarray, n: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per row the sums of ``best`` and ``n`` over its links found in ``known``, which is sorted, and the links that are not.

    A text has hundreds of links, so few rows are taken at once: the memory needed does not depend on the batch's size.
    """
    for start in range(0, len(rows), TEXTS_AT_ONCE):
        batch = rows.slice(start, TEXTS_AT_ONCE)
        links = batch.column(1)
        values, ends = links.flatten().to_numpy(), np.cumsum(links.value_lengths().to_numpy())
        place = np.minimum(np.searchsorted(known, values), max(0, len(known) - 1))
        found = known[place] == values if len(known) else np.zeros(len(values), dtype=bool)
        upto = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends], prepend=0)
        here = [np.where(found, column[place], 0) if len(known) else np.zeros(len(values), dtype=np.int64) for column in (best, n)]
        left = np.concatenate([[0], np.cumsum(~found)])[np.concatenate([[0], ends])]
        rest = pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(values[~found]))
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(upto(x)) for x in here], rest],
                                         names=["_row", "n_best", "count_sum", "rest"])


def with_link_counts(aligned: DataFrame, counts: DataFrame, common_share: int = COMMON_SHARE) -> DataFrame:
    """Add ``n_best`` and ``count_sum``: a row's links that are their piece's most usual, and the sum of their counts.

    Pairs holding at least one in ``common_share`` of all links, of which there can be no more than that many, are sent
    to every task. The links of all rarer pairs meet their counts in a join, where no key is frequent.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * common_share >= total
    common = counts.filter(is_common).select("link", "n", "best").toArrow().sort_by("link")
    shared = aligned.sparkSession.sparkContext.broadcast([common[c].to_numpy() for c in ("link", "n", "best")])

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from known_links(batch, *shared.value)

    looked = written(aligned.select("_row", "links").mapInArrow(
        looked_up, "_row long, n_best long, count_sum long, rest array<long>"), "token-alignment")
    rare = (looked.select("_row", F.explode("rest").alias("link")).join(counts.filter(~is_common), "link")
            .select("_row", F.col("best").alias("n_best"), F.col("n").alias("count_sum")))
    sums = looked.drop("rest").unionByName(rare).groupBy("_row").agg(*[F.sum(c).alias(c) for c in ("n_best", "count_sum")])
    return aligned.drop("links").join(sums, "_row").drop("_row")


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
                     common_share: int = COMMON_SHARE) -> DataFrame:
    """Align the tokens of two tokenizers over a corpus and say how usual each document's alignment is.

    A group is the shortest run of tokens of both sides that covers the same bytes. Two tokens are linked where
    their bytes end together. A pair of ids counts the links of the whole corpus that hold it.

    Returns ``id_col``, ``n_a`` and ``n_b`` (tokens of the byte-level and of the piece tokenizer), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is the most frequent of its piece, ties included), ``count_sum`` (the
    pairs' counts, summed over the links) and ``groups_sha256``, one row per input row. Texts that are null or empty,
    or that a tokenizer changes, have no tokens: zeros and an empty digest. Special tokens written in a text are plain
    text. Rows repeating an id are kept apart and each count. An empty table gives no rows; other columns are ignored.
    The tokenizers' files must lie under the same path on every machine.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = written(align_texts(docs, byte_level_file, piece_file, id_col, text_col)
                      .withColumn("groups_sha256", digest).drop("groups").withColumn("_row", F.monotonically_increasing_id()),
                      "token-alignment")
    counts = written(link_counts(aligned, piece_tokenizer(piece_file)[0].vocab_size()), "token-alignment")
    return with_link_counts(aligned, counts, common_share).select(
        F.col("_id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents under a byte-level and a piece tokenizer, from ``tokenizer_dir`` or the folder TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return align_tokenizers(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
