"""Chat formatting: records of many layouts become one template with a loss mask.

Chat data comes as message lists, prompt and response pairs, instruction
records and more.  A record's layout is recognised by a fingerprint, the hash
of its nested field paths without ignored and optional ones, which selects a declarative mapping to canonical
turns.  The turns are then written with control strings around each; control
strings inside texts are escaped, so that formatted text can be read back.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

FORMATTED = "formatted string, loss_spans array<struct<start: long, length: long>>, layout string"


#: Fields about a record or a turn that say nothing in the conversation.
ABOUT = tuple(
    "id uuid conv_id conversation_id message_id parent_id index idx name source dataset subset split category topic task type "
    "lang language model license url title tags labels score rating quality weight timestamp date created created_at updated_at "
    "meta metadata".split()
)


@dataclass(frozen=True)
class Layout:
    """Where the turns of a layout stand.

    Either ``turns``, a list field whose items hold ``role`` and ``text``
    fields, or ``fields``, pairs of a role and a top-level field in speaking
    order.  ``roles`` renames roles.  Fields named in ``ignored`` may come
    along in the record and in its turns, with all below them.  Top-level
    fields in ``optional`` may be missing; they then give no turn.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()
    ignored: tuple[str, ...] = ABOUT
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        if self.turns:
            return {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"}
        return {name for _, name in self.fields}

    def needed(self, paths: Iterable[str]) -> set[str]:
        """``paths`` without ignored and optional ones."""
        own, turn = self.paths(), f"{self.turns}[]."
        name = {p: re.split(r"[.\[]", p.removeprefix(turn) if self.turns else p, maxsplit=1)[0] for p in paths}
        return {p for p in paths if p not in self.optional and (p in own or name[p] not in self.ignored)}

    def read(self, record: dict) -> list[tuple[str, str]]:
        names = dict(self.roles)
        if self.turns:
            pairs = [(t.get(self.role), t.get(self.text)) for t in record[self.turns]]
        else:
            pairs = [(role, record[name]) for role, name in self.fields if name in record]
        return [(names.get(role, role) or "", text or "") for role, text in pairs]


LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("speakers", turns="conversations", role="from", text="value", roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("prompt", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("instruction", fields=(("system", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all leaves below ``value``; list items share the path ``[]``."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


@lru_cache(maxsize=4096)
def recognised(paths: frozenset[str], layouts: tuple[Layout, ...]) -> tuple[Layout | None, Layout | None]:
    """The layout that ``paths`` fit, and the one that they fit if its list of turns is empty."""
    fits = (x for x in layouts if fingerprint(x.needed(paths)) == fingerprint(x.needed(x.paths())))
    return next(fits, None), next((x for x in layouts if x.turns and x.needed(paths) == {x.turns}), None)


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more into those that already have some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Formatted text, and (start, length) of each trained text in it, in code points."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{_role(role)}\n", escape(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(head), len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`write_turns` has written."""
    found = re.findall(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", formatted, re.DOTALL)
    return [(_read_role(role), unescape(text)) for role, text in found]


def format_records(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, record: str = "record") -> DataFrame:
    """``conv_id, formatted, loss_spans, layout`` for each row of ``records``, whose ``record`` is JSON text.

    ``loss_spans`` marks the assistant's texts, the part to train on.  Null
    texts and roles are empty.  A record whose field paths fit no layout, a
    null and broken JSON keep their row with ``layout`` null and nothing
    formatted.  A record without a turn gives an empty text.  Repeated rows
    are formatted row by row, other columns are ignored, and an empty table
    gives an empty result.
    """

    def convert(text: str | None) -> tuple[str | None, list[dict], str | None]:
        try:
            value = json.loads(text or "null")
        except ValueError:
            value = None
        paths = frozenset(field_paths(value)) if isinstance(value, dict) else frozenset()
        layout, empty = recognised(paths, layouts)
        if layout is None:
            return ("", [], empty.name) if empty and value[empty.turns] == [] else (None, [], None)
        formatted, spans = write_turns(layout.read(value))
        return formatted, [{"start": s, "length": n} for s, n in spans], layout.name

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        for batch in batches:
            done = [convert(x.as_py()) for x in batch.column(record)]
            columns = [pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.string(), span, pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", "formatted", "loss_spans", "layout"])

    kind = records.schema["conv_id"].dataType.simpleString()
    return records.select("conv_id", record).mapInArrow(run, f"conv_id {kind}, {FORMATTED}")


def digests(chats: DataFrame) -> DataFrame:
    """Counts and checksums of formatted chats, read back from their text and loss mask.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn;
    ``loss_sha256`` all trained texts in a row.
    """
    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(formatted: str | None, spans: list) -> tuple:
        formatted = formatted or ""
        turns = read_turns(formatted)
        loss = "".join(unescape(formatted[s["start"] : s["start"] + s["length"]]) for s in spans)
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        sha = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (said, loss)]
        return len(turns), sha[0], len(loss), sha[1], len(formatted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        names = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            rows = [digest(f.as_py(), s.as_py()) for f, s in zip(batch.column("formatted"), batch.column("loss_spans"), strict=True)]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *names])

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.select("conv_id", "formatted", "loss_spans").mapInArrow(run, f"conv_id {kind}, {schema}")


def message_records(turns: DataFrame) -> DataFrame:
    """``conv_id`` and a JSON ``record`` of its messages, from a table with one row per turn.

    Rows go by ``turn`` (null first), then role and text, so that repeated
    turn numbers always come in the same order.
    """
    message: Column = F.struct(F.col("role"), F.coalesce("text", F.lit("")).alias("content"))
    said = F.array_sort(F.collect_list(F.struct("turn", "role", message.alias("message"))))
    grouped = turns.groupBy("conv_id").agg(F.transform(said, lambda x: x["message"]).alias("messages"))
    return grouped.select("conv_id", F.to_json(F.struct("messages"), {"ignoreNullFields": "false"}).alias("record"))
