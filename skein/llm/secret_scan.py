"""Credentials left in documents, found with a trigram index.

A rule's pattern tells which three-character strings any match holds. They make a Boolean query:
all of its clauses have to hold, and a clause holds if all trigrams of one of its alternatives
occur. Each block of documents gets an inverted index of the trigrams that the rules ask for; a
rule's postings are intersected and only the documents left are searched with the pattern. A rule
without mandatory trigrams searches all documents. Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.words import chunks, text_bytes


@dataclass(frozen=True)
class Rule:
    """A match counts if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | re.IGNORECASE * self.any_case)


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
)
SPANS = "array<struct<kind: string, start: int, end: int>>"

# Alternatives that a clause may have; beyond it the string is cut there.
_MOST_STRINGS = 64


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Find the spans of each document that match a rule.

    Returns the id column and ``spans``, ordered by start, then by the rules' order: kind, start
    and end in characters, the end exclusive. A rule's matches are the leftmost that don't overlap;
    those that fail its length test are dropped. Null and empty texts have none. Repeated rows get a
    row each; other columns are ignored.
    """
    finder = _Finder(rules)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for s, _, k, e in own] for own in finder(batch.column(1))]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])

    picked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = picked.select("id", F.lit(None).cast(SPANS).alias("spans")).schema
    return picked.mapInArrow(search, schema).withColumnRenamed("id", id_column)


def redact_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text", length_column: str = "n_chars"
) -> DataFrame:
    """Replace each secret by its kind in angle brackets; overlapping ones by the first one's.

    Rows and columns stay as they are, but for the text and, if there is such a column, its length.
    """
    finder = _Finder(rules)
    names = docs.columns

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = names.index(text_column)
            found = finder(batch.column(at))
            if any(found):
                texts = batch.column(at).to_pylist()
                changed = np.array([bool(own) for own in found])
                texts = [_redacted(text, own) if own else text for text, own in zip(texts, found)]
                columns = batch.columns
                columns[at] = pa.array(texts, batch.schema.field(at).type)
                if length_column in names:
                    i = names.index(length_column)
                    lengths = [len(t) if new else n for t, new, n in zip(texts, changed, columns[i].to_pylist())]
                    columns[i] = pa.array(lengths, columns[i].type)
                batch = pa.RecordBatch.from_arrays(columns, names)
            yield batch

    return docs.mapInArrow(rewrite, docs.schema)


def _redacted(text: str, spans: list[tuple]) -> str:
    parts, done = [], 0
    for start, _, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def trigram_query(rule: Rule) -> list[set[frozenset[str]]]:
    """Clauses that all hold for a text with a match, in lower case: one of each clause's sets occurs in full."""
    clauses: list[set[frozenset[str]]] = []
    _gather(re._parser.parse(rule.pattern), clauses)
    return clauses


def _gather(parsed, clauses: list[set[frozenset[str]]]) -> None:
    strings = {""}

    def close():
        if min(map(len, strings)) >= 3:
            clauses.append({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings})

    for op, value in parsed:
        ends = _strings(op, value)
        if ends is not None and len(strings) * len(ends) <= _MOST_STRINGS:
            strings = {a + b for a in strings for b in ends}
            continue
        close()
        strings = {""}
        if str(op) == "SUBPATTERN":
            _gather(value[-1], clauses)
        elif str(op) in ("MAX_REPEAT", "POSSESSIVE_REPEAT") and value[0]:
            _gather(value[2], clauses)
    close()


def _strings(op, value) -> set[str] | None:
    """All strings that a part of a pattern can match, in lower case; None if there are many."""
    name = str(op)
    if name == "LITERAL":
        return {chr(value).lower()} if value < 128 else None
    if name == "IN" and len(value) <= 8 and all(str(kind) == "LITERAL" and code < 128 for kind, code in value):
        return {chr(code).lower() for _, code in value}
    if name == "SUBPATTERN":
        return _sequence(value[-1])
    if name == "BRANCH":
        each = [_sequence(branch) for branch in value[1]]
        return None if None in each else set().union(*each)
    if name == "MAX_REPEAT" and value[1] <= 8:
        one = _sequence(value[2])
        if one is not None and len(one) ** value[1] <= _MOST_STRINGS:
            return {"".join(x) for n in range(value[0], value[1] + 1) for x in product(one, repeat=n)}
    return None


def _sequence(parsed) -> set[str] | None:
    strings = {""}
    for op, value in parsed:
        ends = _strings(op, value)
        if ends is None or len(strings) * len(ends) > _MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in ends}
    return strings


class _Finder:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.queries = [trigram_query(rule) for rule in rules]
        self.trigrams = sorted({t for query in self.queries for clause in query for option in clause for t in option})

    def __call__(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text the spans (start, rule's place, kind, end), in order."""
        found: list[list[tuple]] = [[] for _ in range(len(texts))]
        data, offsets = text_bytes(texts)
        for first, last in chunks(offsets):
            postings = self._postings(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            block = texts.slice(first, last - first)
            for place, (rule, query) in enumerate(zip(self.rules, self.queries)):
                possible = np.ones(last - first, dtype=bool)
                for clause in query:
                    possible &= np.any([np.all([postings[t] for t in option], axis=0) for option in clause], axis=0)
                docs, pattern = np.flatnonzero(possible), rule.compiled()
                for doc, text in zip(docs.tolist(), block.take(pa.array(docs)).to_pylist()):
                    for match in pattern.finditer(text or ""):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            found[first + doc].append((match.start(), place, rule.kind, match.end()))
        for own in found:
            own.sort()
        return found

    def _postings(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """For each trigram that a rule asks for, which texts hold it (a last one may run into the next text)."""
        docs = len(offsets) - 1
        held = np.zeros((len(self.trigrams) + 1, docs), dtype=bool)
        if len(data) >= 3:
            numbers = np.zeros(1 << 24, dtype=np.uint8 if len(self.trigrams) < 256 else np.uint16)
            for i, (a, b, c) in enumerate(t.encode() for t in self.trigrams):
                numbers[a << 16 | b << 8 | c] = i + 1
            low = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint32)
            number = numbers[low[:-2] << 16 | low[1:-1] << 8 | low[2:]]
            at = np.flatnonzero(number)
            held[number[at], np.searchsorted(offsets, at, "right") - 1] = True
        return {t: held[i + 1] for i, t in enumerate(self.trigrams)}
