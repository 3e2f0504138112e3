"""Conversations of any layout as one training format, and back.

Collections of conversations come as prompt and answer, as instruction, input and output, or as lists of
messages under many names.  The *fingerprint* of a record is the hash of its nested field paths, such as
``messages[].role``.  It selects one of the declared layouts, which says where the turns are; a
worker looks each fingerprint up among the layouts once.

The format marks every turn with its role and masks the assistant's texts for the loss.  A control string
inside a text, of this format or of other common ones, gets a backslash behind its first character, and one
with backslashes there gets one more, so that no text can open or close a turn and each can be read back.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"
TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Where a record has its turns.

    Either ``each`` names a list of messages with their fields for role and text, or ``steps`` lists (role, fields):
    the filled ones of these fields, joined by a blank line, are the turn's text.  ``roles`` renames roles.
    """

    needs: frozenset[str]
    each: str | None = None
    role: str = "role"
    text: str = "content"
    steps: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()


def _messages(each: str, role: str, text: str, roles: tuple[tuple[str, str], ...] = ()) -> Layout:
    return Layout(frozenset({f"{each}[].{role}", f"{each}[].{text}"}), each, role, text, roles=roles)


def _prompt(*fields: str, answer: str, optional: str | None = None) -> Layout:
    asked = (*fields, optional) if optional else fields
    return Layout(frozenset({*fields, answer}), steps=(("system", ("system",)), ("user", asked), (TRAINED_ROLE, (answer,))))


_SPOKEN = (("human", "user"), ("gpt", TRAINED_ROLE), ("bot", TRAINED_ROLE))
#: The first layout whose fields a record has is taken.
LAYOUTS = (
    _messages("messages", "role", "content"),
    _messages("messages", "role", "text"),
    _messages("conversations", "from", "value", _SPOKEN),
    _messages("conversation", "role", "content", _SPOKEN),
    _messages("dialog", "speaker", "text", _SPOKEN),
    _prompt("instruction", answer="output", optional="input"),
    _prompt("prompt", answer="completion"),
    _prompt("prompt", answer="response"),
    _prompt("question", answer="answer", optional="context"),
)


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Paths of all filled fields; list members share one path."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, (list, tuple)):
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    elif value is not None:
        yield path


class _Layouts(dict):
    """Fingerprints to layouts (None for unknown ones), each looked up at first sight."""

    def of(self, record: object) -> Layout | None:
        paths = set(field_paths(record))
        fingerprint = xxhash.xxh3_64_intdigest("\n".join(sorted(paths)))
        if fingerprint not in self:
            self[fingerprint] = next((layout for layout in LAYOUTS if layout.needs <= paths), None)
        return self[fingerprint]


def _string(value: object) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def turns_of(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """The record's (role, text) turns in order."""
    if layout.each:
        renamed = dict(layout.roles)
        messages = [m for m in record[layout.each] if isinstance(m, dict)]
        return [(renamed.get(role := _string(m.get(layout.role)), role), _string(m.get(layout.text))) for m in messages]
    filled = ((role, [_string(record[f]) for f in fields if record.get(f) is not None]) for role, fields in layout.steps)
    return [(role, "\n\n".join(texts)) for role, texts in filled if texts]


def _parsed(text: str | None) -> object:
    try:
        return json.loads(text or "null")
    except ValueError:
        return None


def canonical_turns(records: DataFrame, column: str = "record", turns: str = "turns") -> DataFrame:
    """Add the turns of each record, a JSON text, as a list of role and text.

    A record that is NULL, no valid JSON or in no known layout gets NULL.  Other columns stay; one that has the
    name of the new column is replaced.
    """

    @F.pandas_udf(TURNS)
    def read(texts: pd.Series) -> pd.Series:
        layouts = _Layouts()

        def one(text: str | None) -> list[dict] | None:
            record = _parsed(text)
            layout = layouts.of(record)
            return layout and [{"role": role, "text": said} for role, said in turns_of(record, layout)]

        return texts.map(one, na_action=None).astype(object)

    return records.withColumn(turns, read(F.col(f"`{column}`")))


def records_of_rows(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Gather a table with one turn per row into one JSON record per conversation, in column ``record``.

    The rows need turn, role and text.  They are put in order of turn (NULLs first); rows of the same turn all stay,
    in order of role and text.  NULL roles and texts count as empty.  Other columns are left out.  A conversation
    becomes one text, so it must fit in a task's memory.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = rows.groupBy(F.col(f"`{id_column}`").alias(id_column)).agg(F.sort_array(F.collect_list(said)).alias("messages"))
    return gathered.select(F.col(f"`{id_column}`"), F.to_json(F.struct("messages")).alias("record"))


# Strings that open or close a turn here or in other common formats; group 2 is what follows the first character.
_CONTROL = re.compile(r"([<\[])(\\*)(\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>|/?(?:start|end)_of_turn>)")
_TURN = re.compile(r"<\|turn\|>(.*)\n((?s:.*?))<\|end\|>\n")


def escaped(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    return _CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _line(role: str) -> str:
    """A role as part of one line."""
    return escaped(role).replace("%", "%25").replace("\n", "%0A")


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation's training text, and where the texts to learn start and end in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        opening, said = f"<|turn|>{_line(role)}\n", escaped(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(opening), at + len(opening) + len(said)))
        parts.append(f"{opening}{said}<|end|>\n")
        at += len(parts[-1])
    return "".join(parts), spans


def read_back(text: str) -> list[tuple[str, str]]:
    """The turns of a training text."""
    return [(unescaped(m[1].replace("%0A", "\n").replace("%25", "%")), unescaped(m[2])) for m in _TURN.finditer(text)]


def format_turns(conversations: DataFrame, turns: str = "turns") -> DataFrame:
    """Add ``formatted``, the training text, and ``loss_spans``, the places in it (code points, end exclusive) to learn.

    A conversation with NULL turns gets NULLs, one without turns an empty text.  Other columns stay; those with the names
    of the new ones are replaced.
    """

    @F.pandas_udf("text string, spans array<struct<start:long,end:long>>")
    def write(column: pd.Series) -> pd.DataFrame:
        made = [(None, None) if c is None else formatted([(t["role"], t["text"]) for t in c]) for c in column]
        spans = [s if s is None else [{"start": a, "end": b} for a, b in s] for _, s in made]
        return pd.DataFrame({"text": pd.Series([t for t, _ in made], dtype=object), "spans": pd.Series(spans, dtype=object)})

    made = conversations.withColumn("formatted", write(F.col(f"`{turns}`")))
    return made.withColumns({"loss_spans": F.col("formatted.spans"), "formatted": F.col("formatted.text")})


def read_turns(text: Column) -> Column:
    """Turns of training texts."""

    @F.pandas_udf(TURNS)
    def read(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else [{"role": r, "text": s} for r, s in read_back(t)] for t in texts], dtype=object)

    return read(text)


def learned_text(text: Column, spans: Column) -> Column:
    """What the loss mask covers of training texts, unescaped and joined."""

    @F.pandas_udf(T.StringType())
    def read(texts: pd.Series, masks: pd.Series) -> pd.Series:
        return pd.Series(
            [t if t is None else "".join(unescaped(t[s["start"] : s["end"]]) for s in m) for t, m in zip(texts, masks)], dtype=object
        )

    return read(text, spans)
