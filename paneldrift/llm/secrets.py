"""Secrets in texts, found by reading assignments as a lexer of source and configuration files would.

Lines with an assignment are cut into strings, words, references and signs. ``name = value``, ``name: value``,
``name: type = value`` and ``"name": "value"`` each give a name and a literal. A name that is assigned another name
or a reference to one (``$NAME``, ``${NAME}``) takes over its literal, so that ``a = "..."; password = a`` is seen.
Calls and unknown variables are no literals. A literal counts by how sensitive the words of its names are
and how little it looks like ordinary text. Three fixed forms of credentials are reported as well,
whatever surrounds them. All steps take time in proportion to the text, however long its lines and words are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldrift.llm.tables import documents
from paneldrift.llm.text import slices
from paneldrift.session import ship_package

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "named")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_HINTS = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_TOKEN = re.compile(
    r"""(?P<string>"(?:[^"\\]|\\.)*+"?|'(?:[^'\\]|\\.)*+'?)"""
    r"""|(?P<reference>\$\{[\w.-]++\}|\$[A-Za-z_]\w*+)"""
    r"""|(?P<word>(?:[^\s"'=:,;(){}\[\]<>!]|(?<=[a-z])'(?=[a-z]))++)"""
    r"""|(?P<assign>:=|=>|=(?![=~])|:)|(?P<sign>[=!<>]=|\S)""", re.ASCII)
_ASSIGNS = re.compile("[=:]")
_REFERENCE = re.compile(r"\$\{?([\w.-]+)\}?", re.ASCII)
#: An unquoted word of these characters alone is a variable.
_VARIABLE = re.compile(r"[A-Za-z_.]+")
#: Longer words are no names.
NAME_CHARACTERS = 200
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: How much a word in a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
    "token": 0.8, "apikey": 0.8, "private": 0.6, "auth": 0.6, "key": 0.5, "signature": 0.4, "salt": 0.4,
}
#: A literal is reported from this score.
SCORE = 0.5
MIN_CHARACTERS = 6


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def fixed_spans(text: str) -> list[Span]:
    """Credentials of fixed form: each kind's matches from left to right, without overlap."""
    found = []
    low = text.lower()
    if any(hint in low for hint in _ASSIGN_HINTS):
        found += [Span(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Span(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [Span(*m.span(), "hex") for m in _HEX.finditer(text)]


def name_score(name: str) -> float:
    """The most telling word, or two joined words, of a name: 0 for an ordinary name."""
    words = [w.lower() for w in _NAME_WORD.findall(name)]
    return max((SENSITIVE.get(w, 0.0) for w in words + [a + b for a, b in zip(words, words[1:])]), default=0.0)


def literal_score(literal: str) -> float:
    """0 for what cannot be a secret, 1 for text that mixes kinds of characters without spaces."""
    if len(literal) < MIN_CHARACTERS or re.search(r"\s|\$\{|^<.*>$|^\*+$", literal):
        return 0.0
    kinds = sum(bool(re.search(k, literal)) for k in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    return min(1.0, 0.4 + 0.2 * kinds) * min(1.0, len(set(literal)) / 5)


class Token(NamedTuple):
    kind: str
    text: str
    start: int


def assignment_lines(text: str) -> Iterator[list[Token]]:
    """The tokens of each line with a sign of assignment."""
    at = _ASSIGNS.search(text)
    while at:
        begin, end = text.rfind("\n", 0, at.start()) + 1, text.find("\n", at.start())
        end = len(text) if end < 0 else end
        yield [Token(m.lastgroup, m[0], m.start()) for m in _TOKEN.finditer(text, begin, end)]
        at = _ASSIGNS.search(text, end)


def value_place(line: list[Token], at: int) -> int:
    """Where the value of the assignment at ``at`` stands; a type between name and value is passed over."""
    after = at + 1
    if line[at].text == ":" and after < len(line) and line[after].kind == "word":
        end, depth = after + 1, 0
        while end < min(len(line), after + 12) and (depth or line[end].text in ("[", "<")):
            depth += (line[end].text in ("[", "<")) - (line[end].text in ("]", ">"))
            end += 1
        if end < len(line) and line[end].text == "=":
            return end + 1
    return after


def named_literals(text: str) -> list[Span]:
    """Literals whose names, or the names that they are passed on to, are sensitive."""
    low = text.lower()
    if not _ASSIGNS.search(text) or not any(word in low for word in SENSITIVE):
        return []
    literals: dict[str, tuple[int, int]] = {}
    found = set()
    for line in assignment_lines(text):
        names: list[str] = []
        for i, sign in enumerate(line[1:-1], 1):
            name = line[i - 1]
            if sign.kind != "assign" or name.kind not in ("word", "string") or len(name.text) > NAME_CHARACTERS:
                continue
            names.append(name.text.strip("\"'"))
            at = value_place(line, i)
            value, after = (line[j] if j < len(line) else Token("", "", 0) for j in (at, at + 1))
            if after.text == "=" and value.kind == "word":
                continue  # the value is a name that is assigned the same: a = b = "..."
            span, inner = None, value.text.strip("\"'") if value.kind == "string" else value.text
            if reference := _REFERENCE.fullmatch(inner):
                span = literals.get(reference[1])
            elif value.kind == "string":
                span = value.start + 1, value.start + len(value.text) - (value.text[-1] == value.text[0] and len(value.text) > 1)
            elif value.kind == "word" and after.text not in ("(", "["):
                span = literals.get(inner) or (None if _VARIABLE.fullmatch(inner) else (value.start, value.start + len(inner)))
            if span:
                literals |= dict.fromkeys(names, span)
                if max(map(name_score, names)) * literal_score(text[slice(*span)]) >= SCORE:
                    found.add(Span(*span, "named"))
            names = []
    return sorted(found)


def secret_spans(docs: DataFrame) -> DataFrame:
    """doc_id and spans (start, end, kind; in characters, end exclusive) of every row, by start, then kind.

    A null text counts as empty. Every row has its own result, repeated ones too. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def scan(batches):
        for batch in batches:
            for part in slices(batch):
                rows = []
                for text in part.column("text").to_pylist():
                    spans = fixed_spans(text) + named_literals(text) if text else []
                    rows.append([s._asdict() for s in sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, spans array<struct<start: bigint, end: bigint, kind: string>>")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the fixed forms, a digest of their spans, and all spans as text."""
    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != "named")
    return secret_spans(documents(spark, tables_dir)).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), count("named"))
