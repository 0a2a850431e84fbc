"""Formatting conversations as training text with a loss mask, and reading them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.chat_template import compile_template, unescape

TURN_TEMPLATE = (
    '{% for turn in turns %}<turn {{ turn.role | escape }}>'
    '{% if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% endgeneration %}'
    '{% else %}{{ turn.text | escape }}{% endif %}</turn>{{ "\\n" }}{% endfor %}'
)
# A turn as TURN_TEMPLATE writes it. The escape filter leaves no bare "<" or ">" in roles and texts.
TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>((?:[^\\<]|\\.)*)</turn>\n", re.DOTALL)


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE, conversation_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Render each conversation with a chat template.

    Returns ``conversation_col``, ``formatted`` and ``loss_spans``, the character ranges
    (start, end) the template marks as generated. Turns go by ``turn_col``, nulls first; turns
    sharing a number go by role, then text. Null roles and texts count as empty. Rows with a null
    conversation id form one conversation. An empty table gives no rows; other columns are ignored.
    """
    render = compile_template(template)
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(conversation_col).alias("_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [render({"turns": turns}) for turns in batch.column(1).to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in found] for _, found in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([text for text, _ in done], pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], names=["_id", "formatted", "loss_spans"])

    kind = grouped.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, formatted string, loss_spans array<struct<start:int,end:int>>"
    return grouped.mapInArrow(rendered, schema).withColumnRenamed("_id", conversation_col)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a text that ``TURN_TEMPLATE`` made."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def conversation_digests(formatted: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """Digests of formatted conversations, taken from the turns and loss spans read back out of the text."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"]: s["end"]]) for s in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(), "loss_chars": len(loss),
                             "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(text)})
            if rows:
                found = pa.RecordBatch.from_pylist(rows)
                yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], names=["_id", *found.schema.names])

    kind = formatted.schema[conversation_col].dataType.simpleString()
    schema = (f"_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return (formatted.withColumnRenamed(conversation_col, "_id").select("_id", "formatted", "loss_spans")
            .mapInArrow(digests, schema).withColumnRenamed("_id", conversation_col))
