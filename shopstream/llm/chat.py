"""Conversations as training texts, with the parts that a model should learn to write.

A template marks each turn with control strings. Where a role or text holds such a
string itself, a backslash goes in after its first character, so nobody can forge a
turn; ``unescaped`` takes it out again.

Turns are formatted one by one, where they lie, so a conversation may be of any
length and spread over many executors. Its text is its rows' texts in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.templates import FILTERS, Piece, compile_template

#: Strings that tokenizers of chat models read as control tokens. None has the first character of another inside it.
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
FIRST = "".join(sorted({re.escape(c[0]) for c in CONTROLS}))
REST = "|".join(re.escape(c[1:]) for c in CONTROLS)
TO_ESCAPE = re.compile(rf"([{FIRST}])(?=\\*(?:{REST}))")
TO_UNESCAPE = re.compile(rf"([{FIRST}])\\(?=\\*(?:{REST}))")

TEMPLATE = """
{%- for message in messages -%}
    <|im_start|>{{ message.role | escape }}<|im_sep|>
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    <|im_end|>
{%- endfor -%}
"""
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*)<\|im_end\|>", re.DOTALL)

SPANS = "array<struct<start: int, stop: int>>"


def escaped(text: str) -> str:
    return TO_ESCAPE.sub(r"\1\\", text)


def unescaped(text: str) -> str:
    return TO_UNESCAPE.sub(r"\1", text)


def joined(pieces: Iterable[Piece]) -> tuple[str, list[tuple[int, int]]]:
    """The text of some pieces and the spans in it that are to be learned, in characters."""
    texts, spans, at = [], [], 0
    for text, learned in pieces:
        if learned and spans and spans[-1][1] == at:
            spans[-1] = (spans[-1][0], at + len(text))
        elif learned:
            spans.append((at, at + len(text)))
        texts.append(text)
        at += len(text)
    return "".join(texts), spans


def format_conversations(rows: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, section, turn, formatted, learned) of each turn, from (conv_id, turn, role, text).

    A conversation's text is ``formatted`` in the order of section, turn and
    formatted: section 1 holds its turns, sections 0 and 2 what the template has
    before and after its loop over ``messages``, if anything. ``learned`` has the
    spans under a generation tag. The loop's body sees ``message.role`` and
    ``message.content`` and can't use ``loop``.

    Null roles and texts are empty. Rows without a conv_id make up one conversation;
    null turns come first; repeated rows each count. Other columns are ignored.
    """
    filters = {**FILTERS, "escape": escaped}
    before, _, after = compile_template(template, filters).around_loop("messages")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        body = compile_template(template, filters).around_loop("messages")[1]
        for batch in batches:
            turns = zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True)
            found = [joined(body.render(message={"role": role or "", "content": text or ""})) for role, text in turns]
            spans = pa.array([[{"start": a, "stop": b} for a, b in s] for _, s in found], pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))
            columns = [batch["conv_id"], batch["section"], batch["turn"], pa.array([text for text, _ in found], pa.string()), spans]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "section", "turn", "formatted", "learned"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    turns = rows.select("conv_id", F.lit(1).alias("section"), "turn", "role", "text")
    out = turns.mapInArrow(run, f"conv_id {kinds['conv_id']}, section int, turn {kinds['turn']}, formatted string, learned {SPANS}")
    for section, part in ((0, before), (2, after)):
        text, spans = joined(part.render())
        if text:
            learned = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("stop")) for a, b in spans]).cast(SPANS)
            ids = rows.select("conv_id").distinct()
            out = out.union(ids.select("conv_id", F.lit(section), F.lit(None), F.lit(text), learned))
    return out


class ReadBack:
    """Counts and digests of one conversation, read from its formatted text piece by piece."""

    def __init__(self) -> None:
        self.turns = self.learned = self.length = 0
        self.all_text, self.learned_text = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, spans: list[dict]) -> None:
        self.length += len(formatted)
        for turn in TURN.finditer(formatted):
            self.turns += 1
            self.all_text.update(f"{unescaped(turn[1])}\n{unescaped(turn[2])}\n".encode())
        for span in spans:
            text = unescaped(formatted[span["start"] : span["stop"]])
            self.learned += len(text)
            self.learned_text.update(text.encode())

    def row(self) -> tuple:
        return self.turns, self.all_text.hexdigest(), self.learned, self.learned_text.hexdigest(), self.length


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its text in the default template says: turns, and what is to be learned, as digests.

    A digest needs its text in order, so one task reads each conversation, but holds
    only one batch of its turns at a time.
    """
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reader = None, None

        def ended(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [kind, *kinds])], ["conv_id", *names])

        for batch in batches:
            done = []
            for key, text, spans in zip(*[batch[c].to_pylist() for c in ("conv_id", "formatted", "learned")], strict=True):
                if reader is None or key != current:
                    if reader is not None:
                        done.append((current, *reader.row()))
                    current, reader = key, ReadBack()
                reader.add(text, spans)
            yield ended(done, batch["conv_id"].type)
            last = batch["conv_id"].type
        if reader is not None:
            yield ended([(current, *reader.row())], last)

    in_order = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "section", "turn", "formatted")
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return in_order.select("conv_id", "formatted", "learned").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
