"""License scan: which licenses a text names, and whether they permit its use.

An Aho-Corasick automaton finds all notice phrases and identifier tags in one
pass over the words of a text.  The expression after an identifier tag
(``Apache-2.0 OR (GPL-2.0-only WITH Classpath-exception-2.0)``) is brought into
postfix order with a shunting-yard parser and evaluated against the set of
permitted licenses.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.texts import alnum_words, column_bytes

#: Phrases counted as places, with the label each one gives.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notice phrases: label and strength of the evidence.
NOTICES = {
    "released under the mit license": ("mit", 0.9),
    "licensed under the apache license": ("apache", 0.9),
    "licensed under the gnu general public license": ("gpl", 0.9),
    "lesser general public license": ("lgpl", 0.8),
    "affero general public license": ("agpl", 0.8),
    "mozilla public license": ("mpl", 0.8),
    "bsd license": ("bsd", 0.7),
    "redistribution and use in source and binary forms": ("bsd", 0.9),
    "licensed under cc by": ("cc-by", 0.9),
    "licensed under cc by sa": ("cc-by-sa", 0.9),
    "licensed under cc by nc": ("cc-by-nc", 0.9),
    "creative commons attribution": ("cc-by", 0.7),
    "all rights reserved": ("reserved", 0.5),
}
TAG = "spdx license identifier"
PERMITTED = frozenset({
    "mit", "apache", "bsd", "cc-by", "mit-0", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc",
    "cc0-1.0", "cc-by-4.0", "unlicense", "zlib",
})

_TAG_LINE = re.compile(rb"spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_BINDING = {"or": 1, "and": 2, "with": 3}
#: License identifiers with neither a digit nor a hyphen, which prose could be taken for.
_PLAIN_NAMES = frozenset("""
    mit isc zlib unlicense ncsa curl ruby vim openssl python php wtfpl beerware apache bsd gpl lgpl agpl mpl none noassertion
""".split())


def _names_license(token: str) -> bool:
    return token == "(" or token in _PLAIN_NAMES or any(c.isdigit() or c == "-" for c in token)


def to_postfix(expression: str) -> list[str] | None:
    """The expression's operands and operators in postfix order; None if malformed.

    It ends before prose, before a bracket that closes an earlier one, and
    before the full stop of a sentence.
    """
    out: list[str] = []
    held: list[str] = []
    operand_next = True
    tokens = [t.rstrip(".:") for t in _TOKEN.findall(expression.lower())]
    for token, following in zip(tokens, [*tokens[1:], "("], strict=True):
        if token == "(" and operand_next:
            held.append(token)
        elif token == ")" and not operand_next and "(" not in held:
            break
        elif token == ")" and not operand_next:
            while held and held[-1] != "(":
                out.append(held.pop())
            held.pop()
        elif token in _BINDING and not operand_next and not _names_license(following):
            break
        elif token in _BINDING and not operand_next:
            while held and held[-1] != "(" and _BINDING[held[-1]] >= _BINDING[token]:
                out.append(held.pop())
            held.append(token)
            operand_next = True
        elif token not in _BINDING and token not in "()" and operand_next:
            out.append(token)
            operand_next = False
        elif token not in _BINDING and token not in "()":
            break  # prose or a comment mark after the expression
        else:
            return None
    if operand_next or "(" in held:
        return None
    return out + held[::-1]


def permits(postfix: list[str], permitted: Iterable[str]) -> bool:
    """Whether some choice the expression offers uses permitted licenses only.

    An exception only adds permissions, so ``with`` keeps its license's value.
    """
    stack: list[bool] = []
    for token in postfix:
        if token in _BINDING:
            right, left = stack.pop(), stack.pop()
            stack.append(left or right if token == "or" else left and right if token == "and" else left)
        else:
            stack.append(token in permitted)
    return stack[0]


def licenses_in(postfix: list[str]) -> set[str]:
    """The licenses that an expression names, without exceptions."""
    stack: list[set[str]] = []
    for token in postfix:
        if token in _BINDING:
            right, left = stack.pop(), stack.pop()
            stack.append(left if token == "with" else left | right)
        else:
            stack.append({token})
    return stack[0]


def _automaton() -> ahocorasick.Automaton:
    entries: dict[str, list] = {}
    for phrase, label in BASE_PHRASES.items():
        entries.setdefault(phrase, []).append((True, label, 0.6))
    for phrase, (label, strength) in NOTICES.items():
        entries.setdefault(phrase, []).append((False, label, strength))
    entries[TAG] = [(False, None, 0.0)]
    found = ahocorasick.Automaton()
    for phrase, values in entries.items():
        found.add_word(f" {phrase} ", (len(phrase) + 2, values))
    found.make_automaton()
    return found


def _scan(text: bytes, automaton: ahocorasick.Automaton, permitted: frozenset[str]) -> tuple:
    words = alnum_words(text)
    line = f" {b' '.join(words).decode('latin-1')} "
    starts: list[int] = []
    base: set[str] = set()
    noticed: set[str] = set()
    labels: set[str] = set()
    expressions: list[str] = []
    score, allowed, tagged, seen, at = 0.0, None, False, 0, 0
    for end, (length, values) in automaton.iter(line):
        for is_base, label, strength in values:
            score = max(score, strength)
            if label is None:
                tagged = True
                continue
            noticed.add(label)
            if is_base:
                base.add(label)
                start = end - length + 1
                # Longer phrases can end later yet start earlier than the last one counted.
                seen = seen + line.count(" ", at, start) if start >= at else line.count(" ", 0, start)
                at = start
                starts.append(seen)
    if tagged:
        for written in _TAG_LINE.findall(text):
            postfix = to_postfix(written.decode("utf-8", "replace"))
            if postfix:
                score = 1.0
                labels |= licenses_in(postfix)
                expressions.append(" ".join(postfix))
                allowed = permits(postfix, permitted) and allowed is not False
    if noticed:
        allowed = noticed <= permitted and allowed is not False
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels | noticed)), score, expressions, allowed,
    )


_FIELDS = [
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("expressions", pa.list_(pa.string())), ("permitted", pa.bool_()),
]


def scan_licenses(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", permitted: Iterable[str] = PERMITTED
) -> DataFrame:
    """One row per row of ``docs`` with the licenses its whole text names.

    ``n_base`` counts the places where the words of a base phrase stand
    consecutively, ``first_word`` and ``last_word`` are the first and last of
    those places (null without one).  ``labels`` also holds what longer notices
    and identifier tags name, ``expressions`` the tags' expressions in postfix
    order, ``score`` the strength of the best evidence and ``permitted``
    whether all of it allows use (null without evidence).

    A null or empty text has no words and no evidence.  Repeated rows and null
    ids are kept row by row, malformed expressions are ignored, and other
    columns of ``docs`` are not carried, so their names cannot clash.
    """
    allowed = frozenset(permitted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            rows = [_scan(text, automaton, allowed) for text in column_bytes(batch, "text")]
            columns = list(zip(*rows, strict=True)) or [()] * len(_FIELDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, (_, t) in zip(columns, _FIELDS, strict=True))],
                [id_column, *(name for name, _ in _FIELDS)],
            )

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        scan,
        f"`{id_column}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, expressions array<string>, permitted boolean",
    )
