"""Chat transcripts as training text with a loss mask.

A template states the markup of a turn, the roles whose text is learned, and a
finite-state machine over roles.  The machine runs over each conversation in
turn order and tells which turns come where their role may not speak.  Texts can
hold anything: what would read as markup is escaped, and reading a transcript
back undoes that.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

_ROLE_ESCAPES = {"\\": "\\\\", "\n": "\\n", "|": "\\p"}
_ROLE_CHARACTERS = {code[1]: character for character, code in _ROLE_ESCAPES.items()}


@dataclass(frozen=True)
class Template:
    """How turns are written, which are learned, and who may speak when.

    Markup begins with ``<|``, which never stands in an escaped text.  ``moves``
    maps each state and role to the next state.
    """

    opening: str
    after_role: str
    closing: str
    learned: frozenset[str]
    start: str
    moves: Mapping[str, Mapping[str, str]]


CHAT = Template(
    opening="<|im_start|>",
    after_role="\n",
    closing="<|im_end|>\n",
    learned=frozenset({"assistant"}),
    start="nothing said",
    moves={
        "nothing said": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
)


def escape(text: str) -> str:
    """Put a backslash into each ``<|``, and one more where backslashes stand between already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def next_state(template: Template, state: str, role: str) -> tuple[str, bool]:
    """The state after ``role`` speaks, and whether it may.

    After a turn out of order the machine goes on from where the role leads
    elsewhere; a role that the template doesn't know leaves the state as it is.
    """
    if role in template.moves[state]:
        return template.moves[state][role], True
    return next((moves[role] for moves in template.moves.values() if role in moves), state), False


def format_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Segments of training text for each row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``position`` (from 0), ``in_order`` and ``segments``, whose
    texts joined in order are the transcript; ``loss`` marks what is learned.
    A conversation's rows are taken by turn, nulls first, then by role and text;
    repeated rows are turns of their own.  A null role or text is empty.  Rows stream
    through their task in order, so long conversations need no more memory.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        talk, state, position = object(), template.start, 0
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != talk:
                    talk, state, position = conv, template.start, 0
                role = role or ""
                state, in_order = next_state(template, state, role)
                head = template.opening + "".join(_ROLE_ESCAPES.get(c, c) for c in role) + template.after_role
                parts = [(head, False), (escape(text or ""), role in template.learned), (template.closing, False)]
                out.append({"conv_id": conv, "position": position, "in_order": in_order, "segments": [{"text": t, "loss": loss} for t, loss in parts]})
                position += 1
            yield pa.RecordBatch.from_pylist(out, schema)

    segment = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("in_order", pa.bool_()), ("segments", pa.list_(segment))])
    rows = turns.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text").repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return rows.mapInArrow(write, "conv_id long, position long, in_order boolean, segments array<struct<text string, loss boolean>>")


def read_turn(template: Template, text: str) -> tuple[str, str]:
    """Role and text of one turn of a transcript."""
    pattern = re.escape(template.opening) + "(.*?)" + re.escape(template.after_role) + "(.*)" + re.escape(template.closing)
    role, said = re.fullmatch(pattern, text, re.DOTALL).groups()
    return re.sub(r"\\(.)", lambda code: _ROLE_CHARACTERS[code[1]], role), unescape(said)


def transcript_digests(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row for each conversation of ``format_chats``, read back from its segments.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn,
    ``loss_sha256`` the unescaped text under the loss mask.  ``in_order`` tells
    whether every turn was.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        talk, turns, learned, counts = object(), None, None, None
        for batch in batches:
            done = []
            for conv, in_order, segments in zip(*(batch[c].to_pylist() for c in ("conv_id", "in_order", "segments"))):
                if conv != talk:
                    if counts:
                        done.append((talk, turns, learned, counts))
                    talk, turns, learned, counts = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0, True]
                text = "".join(s["text"] for s in segments)
                turns.update("{}\n{}\n".format(*read_turn(template, text)).encode())
                target = "".join(unescape(s["text"]) for s in segments if s["loss"])
                learned.update(target.encode())
                counts = [counts[0] + 1, counts[1] + len(target), counts[2] + len(text), counts[3] and in_order]
            yield _digest_rows(done)
        if counts:
            yield _digest_rows([(talk, turns, learned, counts)])

    rows = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return rows.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean")


def _digest_rows(talks: list[tuple]) -> pa.RecordBatch:
    rows = [
        {"conv_id": talk, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": loss, "loss_sha256": learned.hexdigest(), "formatted_chars": chars, "in_order": ok}
        for talk, turns, learned, (n, loss, chars, ok) in talks
    ]
    kinds = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "conv_id"), pa.int64()) | {"in_order": pa.bool_()}
    columns = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order")
    return pa.RecordBatch.from_pylist(rows, pa.schema([(c, kinds.get(c, pa.string())) for c in columns]))
