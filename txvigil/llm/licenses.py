"""Licence notices and licence expressions in documents.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a single
pass over the words of a batch of texts.  Behind an identifier tag stands an
expression such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``.  A
shunting-yard parser evaluates it: OR leaves the choice of the more open side, AND
binds to the less open one, and an exception behind WITH opens a licence somewhat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from txvigil.llm.store import text_batches
from txvigil.llm.text import Texts, alphanumeric

BATCH = 1 << 20  # bytes of text at a time
TAG = "spdx license identifier"

# Phrases in lower case without punctuation, and the licence that each one names.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# How freely a text may be reused under each licence.
OPENNESS = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0, "apache": 1.0,
    "cc-by": 0.9, "mpl": 0.7, "epl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.4, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.2, "cc-by-nc-sa": 0.1, "cc-by-nc-nd": 0.1, "all-rights-reserved": 0.0,
}
UNKNOWN = 0.5  # of a licence that is not listed, and of a text without any notice

_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?)")
_COLON = re.compile(rb"[ \t]*:")
_BINDING = {"OR": 1, "AND": 2, "WITH": 3}


def read_expression(text: bytes, at: int = 0) -> list[str]:
    """The tokens of the licence expression that starts at ``at``.  It ends where a
    token no longer fits, so words behind it are not read."""
    tokens, depth = [], 0
    while found := _TOKEN.match(text, at):
        token, complete = found[1].decode(), bool(tokens) and tokens[-1] not in ("(", *_BINDING)
        if complete != (token in _BINDING or token == ")") or (token == ")" and not depth):
            break
        depth += (token == "(") - (token == ")")
        tokens.append(token)
        at = found.end()
    while tokens and tokens[-1] in ("(", *_BINDING):  # nothing follows that these could join
        tokens.pop()
    return tokens


def family(identifier: str) -> str:
    """``gpl`` for ``GPL-2.0-or-later``: an identifier without its version."""
    return re.sub(r"-[0-9][0-9.]*\+?(-.*)?$|\+$", "", identifier.lower())


def evaluate(tokens: list[str]) -> tuple[set[str], float]:
    """The licences that an expression names, and how open it is as a whole.

    Parentheses that are still open at the end count as closed there.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def join() -> None:
        operator, (right, b), (left, a) = waiting.pop(), values.pop(), values.pop()
        if operator == "WITH":
            values.append((left, (a + 1) / 2))
        else:
            values.append((left | right, max(a, b) if operator == "OR" else min(a, b)))

    for token in tokens:
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                join()
            waiting.pop()
        elif token in _BINDING:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[token]:
                join()
            waiting.append(token)
        else:
            name = family(token)
            values.append(({name}, OPENNESS.get(name, UNKNOWN)))
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            join()
    return values[0] if values else (set(), UNKNOWN)


def _automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*phrases, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def find_notices(column: pa.Array, automaton: ahocorasick.Automaton) -> tuple[Texts, list[tuple[int, int, str, list[str]]]]:
    """The words of all texts, and each notice: its text, the word there that it
    starts at, its phrase and the tokens of the expression behind a tag."""
    raw = Texts.of(column)
    texts = alphanumeric(raw)
    kept = np.r_[True, (texts.data[1:] != 32) | (texts.data[:-1] != 32)] if len(texts.data) else np.zeros(0, bool)
    # One character for each byte, and one space between words as in the phrases.
    line = " " + texts.data[kept].tobytes().decode("latin-1")
    place = np.cumsum(kept)[texts.word_starts]
    whole, out = None, []
    for end, phrase in automaton.iter(line):
        first = int(np.searchsorted(place, end - len(phrase)))
        last = first + phrase.count(" ")
        owner = int(texts.text_of_word[first])
        if owner != texts.text_of_word[last]:
            continue
        tokens = []
        if phrase == TAG:
            whole = whole or raw.data.tobytes()
            colon = _COLON.match(whole, int(texts.word_ends[last]))
            tokens = read_expression(whole, colon.end()) if colon else []
        out.append((owner, first - int(texts.first_word[owner]), phrase, tokens))
    return texts, out


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = NOTICES, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``n_words``, ``notices``, ``licenses``
    and ``openness``.

    ``notices`` has the start (in words from 0) and the phrase of every notice in
    the text, overlapping ones included.  ``licenses`` are the distinct names from
    notices and from expressions behind identifier tags.  ``openness`` is that of
    the least open notice, and ``UNKNOWN`` if there is none.  Other columns of
    ``docs`` are left out.  A null text has no words.
    """
    kept = docs.select(*keep, "text")
    notice = T.StructType([T.StructField("word", T.LongType()), T.StructField("phrase", T.StringType())])
    made = [
        T.StructField("n_words", T.LongType()), T.StructField("notices", T.ArrayType(notice)),
        T.StructField("licenses", T.ArrayType(T.StringType())), T.StructField("openness", T.DoubleType()),
    ]
    schema = T.StructType([*(f for f in kept.schema if f.name in keep), *made])
    arrow = [pa.int64(), pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string())])), pa.list_(pa.string()), pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(phrases)
        for batch in text_batches(batches, BATCH):
            texts, found = find_notices(batch.column("text"), automaton)
            notices: list[list] = [[] for _ in range(len(texts))]
            names: list[set[str]] = [set() for _ in range(len(texts))]
            openness: list[list[float]] = [[] for _ in range(len(texts))]
            for owner, word, phrase, tokens in found:
                if phrase == TAG:
                    own, degree = evaluate(tokens)
                else:
                    own, degree = {phrases[phrase]}, OPENNESS.get(phrases[phrase], UNKNOWN)
                notices[owner].append({"word": word, "phrase": phrase})
                names[owner] |= own
                openness[owner].append(degree)
            columns = [texts.n_words, notices, [sorted(n) for n in names], [min(o, default=UNKNOWN) for o in openness]]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *(pa.array(c, kind) for c, kind in zip(columns, arrow, strict=True))], names=schema.names)

    return kept.mapInArrow(scan, schema)
