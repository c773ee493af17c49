r"""Chat records of any known layout as marked-up training text.

A record is a JSON object.  The hash of its nested field paths is its schema
fingerprint; the fingerprint selects a declarative mapping that says where the turns
are.  Turns are written between markers; a marker's first two characters, ``<|``,
never appear inside a text, because every ``<\...|`` there gets one more backslash.
A loss mask names the stretches of the output that are assistant text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record are: in a list of objects, or in fields of fixed roles."""

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        return {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"} if self.turns else {path for _, path in self.fields}


LAYOUTS = {
    "messages": Layout("messages", "role", "content"),
    "dialogue": Layout("conversations", "from", "value", roles=(("human", "user"), ("gpt", "assistant"))),
    "prompt": Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    "prompt_system": Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    "instruction": Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    "instruction_input": Layout(fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
}
_KNOWN = set().union(*(x.paths() for x in LAYOUTS.values()))


def fingerprint(paths: set[str]) -> str:
    """Hash of a set of nested field paths."""
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


_BY_FINGERPRINT = {fingerprint(x.paths()): (name, x) for name, x in LAYOUTS.items()}


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all leaves; a list adds ``[]``."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{path}.{k}" if path else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{path}[]")}
    return {path}


def _text(value: object) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def turns_of(record: object) -> tuple[str | None, list[tuple[str, str]]]:
    """Layout and ``(role, text)`` turns of a record; no layout for a record of unknown shape."""
    name, layout = _BY_FINGERPRINT.get(fingerprint(field_paths(record) & _KNOWN), (None, None))
    if layout is None:
        return None, []
    if layout.turns:
        renamed = dict(layout.roles)
        turns = [(_text(t.get(layout.role)), _text(t.get(layout.text))) for t in record[layout.turns] if isinstance(t, dict)]
        return name, [(renamed.get(role, role), text) for role, text in turns]
    return name, [(role, _text(record[path])) for role, path in layout.fields]


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """Marked-up text, and its loss mask as starts and ends of assistant texts in turn, in characters."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head = START + escape(role).replace("%", "%25").replace("\n", "%0A") + "\n"
        body = escape(text)
        if role == "assistant":
            mask += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), mask


def read_turns(formatted: str, mask: list[int]) -> tuple[list[tuple[str, str]], str]:
    """The turns of a marked-up text, and all text under its loss mask."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, body = part.partition("\n")
        turns.append((unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(body[: -len(END)])))
    return turns, "".join(unescape(formatted[a:b]) for a, b in zip(mask[::2], mask[1::2]))


def format_chats(records: DataFrame) -> DataFrame:
    """``conv_id, layout, formatted, loss_mask`` for every row of ``records(conv_id, record)``.

    A record with fields beyond its layout's is read without them.  Null records,
    broken JSON and unknown shapes give a null layout, an empty text and an empty
    mask.  Null texts and roles are empty.  Other columns are ignored; repeated rows
    and null ids pass through.
    """

    def convert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv_id, record in zip(frame.conv_id, frame.record):
                try:
                    layout, turns = turns_of(json.loads(record or "null"))
                except ValueError:
                    layout, turns = None, []
                rows.append((conv_id, layout, *write_turns(turns)))
            yield pd.DataFrame(rows, columns=["conv_id", "layout", "formatted", "loss_mask"])

    narrow = records.selectExpr("CAST(conv_id AS LONG)", "CAST(record AS STRING)")
    return narrow.mapInPandas(convert, "conv_id long, layout string, formatted string, loss_mask array<int>")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Turn and loss digests, read back from ``formatted(conv_id, formatted, loss_mask)``."""

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv_id, text, mask in zip(frame.conv_id, frame.formatted, frame.loss_mask):
                turns, loss = read_turns(text, list(mask))
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((conv_id, len(turns), sha256(whole.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_mask").mapInPandas(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
