"""Bring chat records of different layouts into one text format.

A record is a JSON object: a list of messages, an instruction with its output, a
prompt with its response, and so on.  The paths of its fields are hashed into a
fingerprint, and the fingerprint chooses the mapping that says where turns are.
Fields that no mapping knows don't count, so extra data does no harm.

The format marks turns as ``<turn role>text</turn>``.  Where a text holds such a
mark itself, the mark is escaped in a way that can be undone.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<turn ", "</turn>"
_TURN = re.compile("<turn ([^>]*)>(.*?)</turn>", re.DOTALL)


@dataclass(frozen=True)
class MessageList:
    """Turns are the items of a list, after a ``system`` field of the record, if it has one."""

    items: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    def layouts(self) -> Iterator[set[str]]:
        items = {f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"}
        yield from (items, items | {"system"})

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        """An item that is no object is a text without a role."""
        if record.get("system"):
            yield "system", as_text(record["system"])
        for item in record[self.items]:
            item = item if isinstance(item, dict) else {self.text: item}
            role = as_text(item.get(self.role))
            yield self.roles.get(role, role), as_text(item.get(self.text))


@dataclass(frozen=True)
class Fields:
    """Turns are fields of the record itself, given as (role, field); some may be absent."""

    required: tuple[tuple[str, str], ...]
    optional: tuple[tuple[str, str], ...]
    order: tuple[str, ...]

    def layouts(self) -> Iterator[set[str]]:
        for size in range(len(self.optional) + 1):
            for some in combinations(self.optional, size):
                yield {name for _, name in (*self.required, *some)}

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        """Neighbouring fields of one role make one turn; absent or null optional ones make none."""
        roles, required = {name: role for role, name in (*self.required, *self.optional)}, dict(
            (name, role) for role, name in self.required)
        found: list[tuple[str, str]] = []
        for name in self.order:
            if name in required or record.get(name):
                role, text = roles[name], as_text(record.get(name))
                if found and found[-1][0] == role:
                    found[-1] = (role, f"{found[-1][1]}\n\n{text}")
                else:
                    found.append((role, text))
        yield from found


#: Where the turns are in each known layout.
MAPPINGS = (
    MessageList("turns", "role", "text"),
    MessageList("messages", "role", "content"),
    MessageList("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    Fields((("user", "instruction"), ("assistant", "output")), (("system", "system"), ("user", "input")),
           ("system", "instruction", "input", "output")),
    Fields((("user", "prompt"), ("assistant", "response")), (("system", "system"),),
           ("system", "prompt", "response")),
    Fields((("user", "prompt"), ("assistant", "completion")), (("system", "system"),),
           ("system", "prompt", "completion")),
)


def as_text(value: object) -> str:
    """A field's text: empty for null, line by line for a list of text parts, and JSON for anything else."""
    if isinstance(value, list) and value and all(isinstance(x, dict) and isinstance(x.get("text"), str) for x in value):
        return "\n".join(part["text"] for part in value)
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def field_paths(value: object, path: str = "", ends: Container[str] = ()) -> Iterator[str]:
    """Paths of all fields down to single values, such as ``messages[].role``, or to one of ``ends``."""
    if path in ends:
        yield path
    elif isinstance(value, dict) and value:
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name, ends)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, f"{path}[]", ends)
    else:
        yield path


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


BY_FINGERPRINT = {fingerprint(paths): mapping for mapping in MAPPINGS for paths in mapping.layouts()}
#: All paths that some layout uses, and those of each layout by itself.
OWN_PATHS = tuple(frozenset(chain.from_iterable(mapping.layouts())) for mapping in MAPPINGS)
KNOWN_PATHS = frozenset(chain.from_iterable(OWN_PATHS))


def layout_of(record: object) -> tuple[str, MessageList | Fields | None]:
    """The fingerprint of a record and the mapping that it selects.

    Fields that no layout uses don't count.  If fields of several layouts are
    there, the first layout that is complete by itself is taken.
    """
    paths = KNOWN_PATHS.intersection(field_paths(record, ends=KNOWN_PATHS))
    for some in (paths, *(paths & own for own in OWN_PATHS)):
        if mapping := BY_FINGERPRINT.get(fingerprint(some)):
            return fingerprint(some), mapping
    return fingerprint(paths), None


def escape(text: str) -> str:
    return text.replace("&", "&amp;").replace(BEGIN, "&lt;turn ").replace(END, "&lt;/turn>")


def unescape(text: str) -> str:
    return text.replace("&lt;", "<").replace("&gt;", ">").replace("&amp;", "&")


def write_chat(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and the spans (in characters) of what assistants say in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{BEGIN}{escape(role).replace('>', '&gt;')}>", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_chat(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def turn_records(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``record`` from rows that hold one turn each: ``conv_id, turn, role, text``.

    Turns stand in the order of ``turn``, then of role and text; repeated rows
    are repeated turns.  A conversation must fit into a task's memory.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    return rows.groupBy("conv_id").agg(turns).select(
        "conv_id", F.to_json(F.struct("turns"), {"ignoreNullFields": "false"}).alias("record"))


def format_chats(records: DataFrame) -> DataFrame:
    """Format the JSON objects in ``record``, one chat each.

    Returns ``conv_id``, the layout's ``fingerprint``, ``n_turns``,
    ``formatted`` and ``loss_spans``, the parts of it to learn from.  A record
    that is null, no JSON object or of an unknown layout has a null
    ``formatted`` and no turns.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            marks, counts, texts, spans = [], [], [], []
            for raw in batch.column("record").to_pylist():
                try:
                    record = json.loads(raw or "null")
                except ValueError:
                    record = None
                mark, mapping = layout_of(record)
                turns = list(mapping.turns(record)) if mapping else []
                text, own = write_chat(turns)
                marks.append(mark)
                counts.append(len(turns))
                texts.append(text if mapping else None)
                spans.append([{"start": a, "end": b} for a, b in own])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(marks, pa.string()), pa.array(counts, pa.int64()),
                 pa.array(texts, pa.string()), pa.array(spans, spans_type)],
                ["conv_id", "fingerprint", "n_turns", "formatted", "loss_spans"])

    kind = records.schema["conv_id"].dataType.simpleString()
    return records.select("conv_id", "record").mapInArrow(
        convert, f"conv_id {kind}, fingerprint string, n_turns long, formatted string, "
                 "loss_spans array<struct<start: long, end: long>>")


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a reader gets back from formatted chats, as counts and SHA-256 digests.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text,
    line feed for each turn), ``loss_chars`` and ``loss_sha256`` (all text
    under the loss spans, unescaped) and ``formatted_chars``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sha(text: str) -> str:
            return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(),
                                   strict=True):
                turns = read_chat(text or "")
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned),
                             len(text or "")))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")
