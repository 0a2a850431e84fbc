"""Metadata and plain-text conversion records derived from WARC response records."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# As in browsers, hidden parts that are never closed reach to the end of the page.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
HEAD = re.compile(r"<head\b.*?</head\s*>", re.DOTALL | re.IGNORECASE)
HEAD_END = re.compile(r"</head\s*>", re.IGNORECASE)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre)\b[^<>]*>", re.IGNORECASE)
TAG = re.compile(r"<[^<>]*>")
SPACES = re.compile(r"[ \t\r\f\v\xa0]+")
LINES = re.compile(r"\s*\n\s*")
TITLE = re.compile(r"<title[^<>]*>(.*?)(?:</title\s*>|\Z)", re.DOTALL | re.IGNORECASE)
LINK = re.compile(r"""<a\b[^<>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
# Types that hold text, and those of them that are HTML. A response without a type is taken for HTML.
TEXTUAL = re.compile(r"\s*(?:$|text/|application/(?:[\w.-]+\+)?(?:xml|json|xhtml)\b)", re.IGNORECASE)
HTML = re.compile(r"\s*(?:$|text/html\b|application/xhtml)", re.IGNORECASE)
COPIED = ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID")
OUT = ("source_record_id string, record_id string, warc_type string, refers_to string, target_uri string, "
       "warc_date string, content_type string, content_length long, block_digest string, content string, record binary")


def digest(block: bytes) -> str:
    """A block digest as WARC writes it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def decoded(line: bytes) -> str:
    """A header line as UTF-8 or, where it is not, as Latin-1, which loses no byte."""
    try:
        return line.decode()
    except UnicodeDecodeError:
        return line.decode("latin-1")


def headers(head: bytes) -> list[tuple[str, str]]:
    """All header lines after the first as (name, value), repeats included, in their order and spelling.

    A line that starts with a blank continues the value before it.
    """
    found: list[tuple[str, str]] = []
    for line in map(decoded, re.split(rb"\r?\n", head)[1:]):
        name, colon, value = line.partition(":")
        if line[:1] in (" ", "\t") and found:
            found[-1] = (found[-1][0], f"{found[-1][1]} {line.strip()}".strip())
        elif colon:
            found.append((name.strip(), value.strip()))
    return found


def by_name(lines: list[tuple[str, str]]) -> dict[str, str]:
    """The first value of each header by its name in lower case."""
    return {name.lower(): value for name, value in reversed(lines)}


def unchunked(body: bytes) -> bytes:
    """A body sent in chunks, put together; what follows a broken chunk is left as it is."""
    parts, at = [], 0
    while at < len(body):
        line = body.find(b"\r\n", at)
        size = body[at:line].split(b";")[0].strip()
        if line < 0 or not re.fullmatch(rb"[0-9A-Fa-f]{1,15}", size):
            parts.append(body[at:])
            break
        length = int(size, 16)
        if not length:
            break
        parts.append(body[line + 2: line + 2 + length])
        at = line + 4 + length
    return b"".join(parts)


def unpacked(body: bytes, answered: dict[str, str]) -> bytes | None:
    """The body without its transfer and content codings; None if a coding is unknown or the data broken."""
    if "chunked" in answered.get("transfer-encoding", "").lower():
        body = unchunked(body)
    for coding in reversed(answered.get("content-encoding", "").lower().split(",")):
        coding = coding.strip()
        if coding in ("", "identity"):
            continue
        if coding not in ("gzip", "x-gzip", "deflate"):
            return None
        try:
            # 47: a gzip or zlib header is recognised. Some servers send deflated data without one.
            raw = coding == "deflate" and (len(body) < 2 or body[0] & 15 != 8 or int.from_bytes(body[:2]) % 31)
            body = zlib.decompressobj(-15 if raw else 47).decompress(body)
        except zlib.error:
            return None
    return body


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block element."""
    shown = HIDDEN.sub(" ", page)
    # Up to the last end of a head, every search for one ends soon; behind it there is none to find.
    end = max((found.end() for found in HEAD_END.finditer(shown)), default=0)
    text = TAG.sub("", BREAK.sub("\n", HEAD.sub(" ", shown[:end]) + shown[end:]))
    return LINES.sub("\n", SPACES.sub(" ", html.unescape(text))).strip()


def build(kind: str, source: dict[str, str], content_type: str, block: bytes) -> tuple:
    """One derived record: its columns and its bytes in WARC/1.1 form. The id follows from the source's id and kind."""
    origin = source.get("warc-record-id", "")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin} {kind}')}>"
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": origin,
             **{name: source[name.lower()] for name in COPIED if name.lower() in source},
             "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named.items()) + "\r\n"
    return (origin, record_id, kind, origin, source.get("warc-target-uri"), source.get("warc-date"), content_type,
            len(block), named["WARC-Block-Digest"], block.decode("utf-8", "replace"), head.encode() + block + b"\r\n\r\n")


def derive(record: bytes | None) -> list[tuple]:
    """The metadata and, for text, conversion record of one response record; none for any other record."""
    head, found, block = (record or b"").partition(b"\r\n\r\n")
    source_lines = headers(head)
    source = by_name(source_lines)
    if not found or source.get("warc-type") != "response":
        return []
    length = source.get("content-length", "")
    block = block[: int(length)] if length.isdigit() else block.removesuffix(b"\r\n\r\n")
    http, _, body = block.partition(b"\r\n\r\n")
    http_lines = headers(http)
    answered = by_name(http_lines)
    status = http.split(b"\r\n", 1)[0].decode("latin-1").split(" ")
    kind = answered.get("content-type", "")
    charset = CHARSET.search(kind)
    plain = unpacked(body, answered) if TEXTUAL.match(kind) else None
    try:
        page = (plain or b"").decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = (plain or b"").decode("utf-8", "replace")
    title = TITLE.search(page)
    about = [("http-status", status[1] if len(status) > 1 else ""), ("http-content-type", kind),
             ("payload-digest", digest(body)), ("source-block-digest", source.get("warc-block-digest", "")),
             ("title", " ".join(html.unescape(title[1]).split()) if title else "")]
    about += [("outlink", " ".join(html.unescape(a or b or c).split())) for a, b, c in LINK.findall(page)]
    about += [("source-header", f"{name}: {value}") for name, value in source_lines]
    about += [("http-header", f"{name}: {value}") for name, value in http_lines]
    lines = "".join(f"{name}: {value}\r\n" for name, value in about if value)
    metadata = build("metadata", source, "application/warc-fields", lines.encode())
    if plain is None:
        return [metadata]
    text = plain_text(page) if HTML.match(kind) else page.strip()
    return [metadata, build("conversion", source, "text/plain", text.encode())]


def derived_records(responses: DataFrame, id_col: str = "page_id", record_col: str = "record") -> DataFrame:
    """Build the linked metadata and conversion records of WARC response records.

    ``record_col`` holds one whole record as bytes. Each response with a text gives two rows, which keep ``id_col``,
    refer to it by its id, copy its target address and date, and carry their own digest, text and
    record bytes. The metadata record lists the HTTP status and type, payload and source digests, title
    and links, then every header of the source record (``source-header``) and of its HTTP response (``http-header``),
    repeats included. Gzip, deflate and chunked bodies are decoded; images and other data, and bodies that cannot be
    decoded, give only a metadata record. Header names are matched in any case. Null, truncated or other records give no rows; an empty page gives an empty conversion.
    Repeated records give repeated rows. Other columns are ignored.
    """
    names = ["_id", *(part.split()[0] for part in OUT.split(", "))]
    types = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[part.split()[1]] for part in OUT.split(", ")]

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                found = [derive(record) for record in batch.column(1).to_pylist()]
                keys = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(rows) for rows in found])))
                columns = zip(*[row for rows in found for row in rows]) if len(keys) else [[] for _ in types]
                yield pa.RecordBatch.from_arrays([keys, *[pa.array(c, t) for c, t in zip(columns, types)]], names=names)

    rows = responses.selectExpr(f"`{id_col}` AS _id", f"`{record_col}` AS _record")
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(built, f"_id {kind}, {OUT}").withColumnRenamed("_id", id_col)
