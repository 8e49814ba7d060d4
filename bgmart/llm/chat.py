"""Formats conversations as training windows of a limited number of tokens.

A turn is written as <s>role, a line feed, its text and </s>. Running sums of the turns' tokens, as written, cut a conversation into
windows at turns. Each window after the first begins with the system turn and as many of the last turns as
HISTORY tokens hold. Only assistant turns that no earlier window had are targets; spans of characters mark them.
Turns are streamed in order, so a conversation of any length takes the memory of one window.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from bgmart.llm.tokens import encoder, tokenizer_path
from bgmart.llm.words import slices

WINDOW, HISTORY = 2048, 512
#: Strings that chat models read as control strings. In a text, a backslash goes behind their first character.
CONTROL = r"/?s>|/?INST\]|</?SYS>>"
_ESCAPE, _UNESCAPE = re.compile(rf"([<\[])(\\*)({CONTROL})"), re.compile(rf"([<\[])(\\*)\\({CONTROL})")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def _header(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(header))


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a window."""
    turns = [x.removeprefix("<s>").split("\n", 1) for x in text.split("</s>")[:-1]]
    return [(_role(header), unescape(body)) for header, body in turns]


def _written(role: str, text: str) -> tuple[str, str, str]:
    """A turn as it stands in a window: its header, its text and its end mark."""
    return f"<s>{_header(role)}\n", escape(text), "</s>"


def _window(number: int, conversation: int, repeated: list[tuple], new: list[tuple]) -> dict:
    text, spans = "", []
    parts = []
    at = 0
    for k, (role, body, _) in enumerate([*repeated, *new]):
        head, body, end = _written(role, body)
        if k >= len(repeated) and role == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, end]
        at += len(head) + len(body) + len(end)
    text = "".join(parts)
    return {"conv_id": conversation, "window": number, "repeated": len(repeated), "turns": len(new), "text": text,
            "loss": spans}


def windows(turns: Iterator[tuple[int, str, str, int]], budget: int, history: int) -> Iterator[dict]:
    """The windows of ordered turns (conversation, role, text, tokens)."""
    conversation = object()
    system, repeated, new, past, total, number = [], [], [], [], 0, 0
    for owner, *turn in turns:
        if owner != conversation:
            if new:
                yield _window(number, conversation, repeated, new)
            conversation, repeated, new, past, total, number = owner, [], [], [], 0, 0
            system = [turn] if turn[0] == "system" else []
        elif new and total + turn[2] > budget:
            yield _window(number, conversation, repeated, new)
            number += 1
            room = min(history, budget - turn[2] - sum(x[2] for x in system))
            repeated, total = [], 0
            for x in reversed(past):
                if total + x[2] > room:
                    break
                repeated.insert(0, x)
                total += x[2]
            repeated = system + repeated
            total, new = sum(x[2] for x in repeated), []
        new.append(turn)
        total += turn[2]
        if turn is not (system or [None])[0]:
            past.append(turn)
            while len(past) > 1 and sum(x[2] for x in past[1:]) >= history:
                past.pop(0)
    if new:
        yield _window(number, conversation, repeated, new)


WINDOWS = "conv_id long, window long, repeated long, turns long, text string, loss array<struct<start: long, end: long>>"
_WINDOWS = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("repeated", pa.int64()), ("turns", pa.int64()),
                      ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    found = []
    for row in rows:
        found.append(row)
        if len(found) == size:
            yield pa.RecordBatch.from_pylist(found, schema)
            found = []
    yield pa.RecordBatch.from_pylist(found, schema)


def format_conversations(conversations: DataFrame, tokenizer: str | None = None, budget: int = WINDOW,
                         history: int = HISTORY) -> DataFrame:
    """Windows of every conversation of `conversations` (conv_id, turn, role, text).

    Returns conv_id, window (from 0), repeated (how many turns at its start other windows had), turns (how many follow),
    text and loss, the character spans of its targets. Turns go by turn number, nulls first, then by role and text; repeated rows stay.
    A null role or text is empty. A turn that is longer than the budget has a window of its own.
    """
    tokenizer = tokenizer or tokenizer_path("word_bpe_49k.json")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[tuple[int, str, str, int]]:
            for batch in slices(batches, "text"):
                roles, texts = ([x or "" for x in batch[name].to_pylist()] for name in ("role", "text"))
                written = pa.array(["".join(_written(*x)) for x in zip(roles, texts)], pa.large_string())
                yield from zip(batch["conv_id"].to_pylist(), roles, texts, encoder(tokenizer).count(written).tolist())

        return _batches(windows(counted(), budget, history), _WINDOWS)

    return conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text").mapInArrow(formatted, WINDOWS)


def digest_windows(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their text.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text and line feed of each turn), loss_chars and loss_sha256
    (over the targets' text), and formatted_chars. Repeated turns count in the last alone.
    """
    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
             "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        row = None
        for x in (x for batch in batches for x in batch.to_pylist()):
            if row is None or row["conv_id"] != x["conv_id"]:
                if row:
                    yield row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
                row = {"conv_id": x["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                turns, loss = hashlib.sha256(), hashlib.sha256()
            for role, text in parse_turns(x["text"])[x["repeated"]:]:
                turns.update(f"{role}\n{text}\n".encode())
                row["n_turns"] += 1
            for span in x["loss"]:
                target = unescape(x["text"][span["start"]:span["end"]])
                loss.update(target.encode())
                row["loss_chars"] += len(target)
            row["formatted_chars"] += len(x["text"])
        if row:
            yield row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        lambda batches: _batches(digests(batches), pa.schema(list(kinds.items()))),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
