"""One chat format for conversation records of many layouts.

A record is a JSON object.  The hash of its nested field paths, its schema
fingerprint, selects a declarative mapping that turns it into canonical turns
(role, text).  The turns are written into one string with turn markers, and a
loss mask gives the ranges of the assistant's texts.  Control strings inside
texts are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tagtally.llm.common import per_row

TURN_START, TURN_END = "### ", "</turn>\n"
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    fields: (role, path of the text) for records with one field for each turn.
    turns, role, text: the list of turns and the names of its members.
    """

    name: str
    fields: tuple[tuple[str, str], ...] = ()
    turns: str = ""
    role: str = ""
    text: str = ""

    def paths(self) -> list[str]:
        if self.turns:
            return [f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"]
        return [path for _, path in self.fields]

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.turns:
            return [(turn.get(self.role) or "", turn.get(self.text) or "") for turn in record[self.turns]]
        return [(role, record[path] or "") for role, path in self.fields]


LAYOUTS = (
    Layout("prompt", (("user", "prompt"), ("assistant", "completion"))),
    Layout("instruction", (("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("conversations", turns="conversations", role="from", text="value"),
)


def field_paths(value, prefix: str = "") -> set[str]:
    """Paths of all leaves of a JSON value; list positions are written ``[]``."""
    if isinstance(value, dict):
        return {path for key, inner in value.items() for path in field_paths(inner, f"{prefix}.{key}" if prefix else key)}
    if isinstance(value, list):
        return {path for inner in value for path in field_paths(inner, prefix + "[]")}
    return {prefix}


def fingerprint(paths) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


BY_FINGERPRINT = {fingerprint(layout.paths()): layout for layout in LAYOUTS}
KNOWN_PATHS = {path for layout in LAYOUTS for path in layout.paths()}


def canonical_turns(record: str | None) -> tuple[str, list[tuple[str, str]]] | None:
    """Layout name and turns of a JSON record; None when no mapping has its fingerprint.

    Fields that no mapping knows, such as ids or dates, do not count.
    """
    try:
        value = json.loads(record or "null")
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    layout = BY_FINGERPRINT.get(fingerprint(field_paths(value) & KNOWN_PATHS))
    return (layout.name, layout.read(value)) if layout else None


def escape(text: str) -> str:
    """Put a backslash into control strings, so that no marker occurs in the result."""
    return text.replace("\\", "\\\\").replace("##", "#\\#").replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The formatted conversation and its loss mask: start and end of each assistant text."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head = f"{TURN_START}{escape(role).replace(':', chr(92) + ':')}: "
        body = escape(text)
        if role == "assistant":
            mask += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, TURN_END]
        at += len(head) + len(body) + len(TURN_END)
    return "".join(parts), mask


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, exactly as they were rendered."""
    turns = []
    for part in formatted.split(TURN_END)[:-1]:
        head = re.match(r"### ((?:[^\\:]|\\.)*): ", part, re.DOTALL)
        turns.append((unescape(head[1]), unescape(part[head.end() :])))
    return turns


FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("layout", pa.string()), ("formatted", pa.string()), ("loss_mask", pa.list_(pa.int64())),
])


def format_records(records: DataFrame) -> DataFrame:
    """conv_id, layout, formatted text and loss mask for records (conv_id, record).

    A record that is null, no JSON object or of an unknown layout keeps its row,
    with null results.
    """

    def one(conv_id, record):
        found = canonical_turns(record)
        return [(conv_id, found[0], *render(found[1])) if found else (conv_id, None, None, None)]

    return records.select("conv_id", "record").mapInArrow(
        per_row(FORMATTED, one), "conv_id long, layout string, formatted string, loss_mask array<long>"
    )
