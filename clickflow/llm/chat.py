"""Render conversations as training text that can be read back exactly.

Grammar of a rendered conversation::

    conversation := turn*
    turn         := "<|im_start|>" role LF text "<|im_end|>" LF

Role and text may hold no bare control string.  Where they do, a backslash goes in after the
string's first character; a string that already looks escaped gets one more, so reading
removes exactly one.  A role's line feeds are escaped as backslash-n in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Strings that chat models read as structure, not as text.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
           "<<SYS>>", "<</SYS>>")
START, END = CONTROL[:2]
_BARE = re.compile("|".join(re.escape(c) for c in CONTROL))
_ESCAPABLE = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL))
_ESCAPED = re.compile("|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in CONTROL))
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _ESCAPABLE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render_turn(role: str, text: str) -> str:
    return f"{START}{role}\n{text}{END}\n"


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a rendered conversation with the span of each text in it.

    Raises ValueError where ``formatted`` does not follow the grammar.
    """
    turns, at = [], 0
    while at < len(formatted):
        m = _TURN.match(formatted, at)
        if m is None or _BARE.search(m[1]) or _BARE.search(m[2]):
            raise ValueError(f"no well-formed turn at character {at}")
        turns.append((_unescape_role(m[1]), unescape(m[2]), *m.span(2)))
        at = m.end()
    return turns


def _reads_back(segment: str, turn: Turn) -> bool:
    try:
        return [t[:2] for t in parse(segment)] == [turn]
    except ValueError:
        return False


def render(turns: list[Turn]) -> str:
    """Render ``turns`` so that :func:`parse` recovers them, escaping only texts that conflict."""
    segments = []
    for role, text in turns:
        segment = render_turn(role, text)
        if not _reads_back(segment, (role, text)):
            segment = render_turn(_escape_role(role), escape(text))
        segments.append(segment)
    formatted = "".join(segments)
    if [t[:2] for t in parse(formatted)] != turns:
        raise ValueError("a conversation does not read back as its source")
    return formatted


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, formatted and loss_spans: the (start, stop) code points of the assistant
    texts in ``formatted``, the only parts that a model should learn to produce.

    Turns are ordered by ``turn``; equal ones by role and text, so repeated rows stay, side by
    side.  A null role or text counts as empty, null ``turn`` comes first, and rows with a null
    conv_id form one conversation.  Other columns are ignored.  Partitions are sorted and
    streamed, so memory holds one rendered conversation at a time, never a whole partition.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.large_string()),
                        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])

    def finish(conv_id: int | None, said: list[Turn]) -> dict:
        formatted = render(said)
        spans = [{"start": a, "stop": b} for role, _, a, b in parse(formatted) if role == "assistant"]
        return {"conv_id": conv_id, "formatted": formatted, "loss_spans": spans}

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, said, rows, size = None, [], [], 0
        for batch in batches:
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if said and conv_id != current:
                    rows.append(finish(current, said))
                    size += len(rows[-1]["formatted"])
                    said = []
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                current = conv_id
                said.append((role, text))
        if said:
            rows.append(finish(current, said))
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    ordered = (turns.select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(
        stream, "conv_id long, formatted string, loss_spans array<struct<start: long, stop: long>>")


def read_back_digests(conversations: DataFrame) -> DataFrame:
    """Summarise rendered conversations by what a reader recovers from them.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (of the unescaped text under the loss spans) and formatted_chars.
    Comparing them with the source's digests proves the round trip without moving the texts.
    """
    import hashlib

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, formatted, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = parse(formatted)
                whole, loss, loss_chars = hashlib.sha256(), hashlib.sha256(), 0
                for role, text, _, _ in turns:
                    whole.update(f"{role}\n{text}\n".encode())
                for span in spans:
                    text = unescape(formatted[span["start"]:span["stop"]])
                    loss.update(text.encode())
                    loss_chars += len(text)
                rows.append({"conv_id": conv_id, "n_turns": len(turns), "turns_sha256": whole.hexdigest(),
                             "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(),
                             "formatted_chars": len(formatted)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return conversations.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")
