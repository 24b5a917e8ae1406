"""Chat records of many layouts, formatted as marked turns with a loss mask.

A record's layout is recognised by the hash of its nested field paths, which selects a
declarative mapping from those paths to turns.  Every turn becomes

    <|role|>
    text<|end|>

Control strings inside a text get a backslash after their first character, which reading
takes away again, so no text can open or close a turn.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from hourcast.llm.stored import extended

# Per layout: the list that holds the turns ("" for the record itself), then per turn the
# role (a field after "$", else the role's name) and the fields whose texts it joins.
LAYOUTS: dict[str, tuple[str, list[tuple[str, list[str]]]]] = {
    "turn": ("", [("$role", ["text"])]),
    "messages": ("messages", [("$role", ["content"])]),
    "conversations": ("conversations", [("$from", ["value"])]),
    "prompt_completion": ("", [("user", ["prompt"]), ("assistant", ["completion"])]),
    "prompt_response": ("", [("user", ["prompt"]), ("assistant", ["response"])]),
    "question_answer": ("", [("user", ["question"]), ("assistant", ["answer"])]),
    "instruction": ("", [("user", ["instruction"]), ("assistant", ["output"])]),
    "instruction_input": ("", [("user", ["instruction", "input"]), ("assistant", ["output"])]),
}
# Role names that mean user or assistant in some layouts.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
LOSS_ROLE = "assistant"

# Starts of control strings: those of this template, and those that common tokenizers know.
_CONTROL = r"(?=\||/?s>|<SYS>>|</SYS>>|INST\]|/INST\])"
_ESCAPE = re.compile(r"([<\[]\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[]\\*)\\" + _CONTROL)
_TURN = re.compile(r"<\|([^\n|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def field_paths(value: Any, at: str = "") -> set[str]:
    """Paths of the leaves of nested JSON, ``[]`` standing for the items of a list."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at}


def _layout_paths(layout: tuple[str, list[tuple[str, list[str]]]]) -> set[str]:
    inside, turns = layout
    fields = {f for role, texts in turns for f in [*texts, *([role[1:]] if role[0] == "$" else [])]}
    return {f"{inside}[].{f}" if inside else f for f in fields}


def layout_fingerprint(paths: set[str]) -> str:
    """Hash of the paths that carry chat content; other fields of a record don't count."""
    known = set().union(*map(_layout_paths, LAYOUTS.values()))
    return hashlib.sha256("\n".join(sorted(paths & known)).encode()).hexdigest()[:16]


def canonical_turns(record: Any, mappings: dict[str, str]) -> tuple[str | None, list[tuple[str, str]]]:
    """The record's layout, None if unknown, and its turns as (role, text); null texts are empty."""
    name = mappings.get(layout_fingerprint(field_paths(record)))
    if name is None:
        return None, []
    inside, turns = LAYOUTS[name]
    found = []
    for item in record[inside] if inside else [record]:
        for role, fields in turns:
            said = str(item.get(role[1:]) or "") if role[0] == "$" else role
            found.append((ROLES.get(said, said), "\n".join(str(item[f]) for f in fields if item.get(f) not in (None, ""))))
    return name, found


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and where its text stands in it if the model learns from it (else 0, 0)."""
    name = role.replace("%", "%25").replace("|", "%7C").replace("\n", "%0A")
    head, body = f"<|{name}|>\n", escape(text)
    learn = (len(head), len(head) + len(body)) if role == LOSS_ROLE else (0, 0)
    return f"{head}{body}<|end|>\n", *learn


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text, as they were before formatting."""
    return [(r.replace("%0A", "\n").replace("%7C", "|").replace("%25", "%"), unescape(t)) for r, t in _TURN.findall(formatted)]


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """Format the chat records in a JSON column, one row per turn.

    Replaces the column by ``layout``, ``part`` (the turn's place in its record),
    ``formatted``, ``loss_start`` and ``loss_end`` (code points of ``formatted``), which win
    over columns of the same name; other columns stay.  Joining ``formatted`` in order gives
    the whole conversation.  A record that is null, no JSON or of an unknown layout gives one
    row with a null ``layout`` and ``formatted``; one with an empty list of turns gives none.
    """
    results = {"layout": pa.string(), "part": pa.int32(), "formatted": pa.string(), "loss_start": pa.int64(), "loss_end": pa.int64()}
    kept = [c for c in records.columns if c != record and c not in results]
    schema = extended(records.select(*kept).schema, "layout string, part int, formatted string, loss_start long, loss_end long")
    mappings = {layout_fingerprint(_layout_paths(layout)): name for name, layout in LAYOUTS.items()}

    def parsed(text: str | None) -> Any:
        try:
            return json.loads(text or "null")
        except ValueError:
            return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, rows = [], []
            for i, text in enumerate(batch.column(record).to_pylist()):
                value = parsed(text)
                if isinstance(value, dict) and any(value.get(inside) == [] for inside, _ in LAYOUTS.values() if inside):
                    continue
                name, turns = canonical_turns(value, mappings)
                new = [(name, k, *format_turn(*turn)) for k, turn in enumerate(turns)] or [(None, 0, None, None, None)]
                rows += new
                source += [i] * len(new)
            if rows:
                before = [batch.column(c).take(pa.array(source)) for c in kept]
                made = [pa.array(c, t) for c, t in zip(zip(*rows), results.values())]
                yield pa.RecordBatch.from_arrays([*before, *made], [*kept, *results])

    return records.select(*kept, record).mapInArrow(run, schema)


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id", order: str = "turn") -> DataFrame:
    """Read formatted turns back and digest each conversation, for checking a corpus.

    Returns per conversation ``n_turns``, ``turns_sha256`` (role, newline, text, newline of
    every turn), ``loss_chars`` and ``loss_sha256`` (the text under the loss mask) and
    ``formatted_chars``.  Turns stream through in order, so a conversation of any length
    takes no more memory than a batch.  Turns with equal order are taken in order of their
    formatted text.
    """
    kind = formatted.schema[conversation].dataType.simpleString()
    schema = f"`{conversation}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def result(rows: list[tuple]) -> pa.RecordBatch:
            columns = [list(c) for c in zip(*((k, n, t.hexdigest(), m, loss.hexdigest(), f) for k, n, t, m, loss, f in rows))]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], key_type), *map(pa.array, columns[1:])], names)

        for batch in batches:
            key_type, done = batch.schema.field(conversation).type, []
            columns = (batch.column(c).to_pylist() for c in (conversation, "formatted", "loss_start", "loss_end"))
            for key, text, start, end in zip(*columns):
                if state is None or key != current:
                    if state is not None:
                        done.append((current, *state))
                    current, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text or ""):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                learned = unescape((text or "")[start or 0 : end or 0])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text or "")
            if done:
                yield result(done)
        if state is not None:
            yield result([(current, *state)])

    rows = formatted.select(conversation, order, "part", "formatted", "loss_start", "loss_end")
    return rows.repartition(conversation).sortWithinPartitions(conversation, order, "part", "formatted").mapInArrow(run, schema)
