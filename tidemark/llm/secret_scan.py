"""Secrets in texts, by pattern and by assignment.

Three patterns find credentials by their look: assignments to a few well
known names, access key ids and long hexadecimal runs.  A small lexer adds
what patterns miss.  It reads lines of source code and configuration as
``name = value`` or ``name: value``, where a value joins quoted strings, bare
words and other names with ``+``.  Names seen earlier in the text stand for
their literals, so a key stored in ``x`` and later assigned to ``password``
is found where it is written.  A type may stand between name and value, as in
``name: type = value``, and a label before the name, as in ``INFO: name =
value``.  Strings inside calls and brackets, with prefixes, in triple quotes
or on the next line are read as well.  A literal is reported when the name it ends up
in and its own characters together score ``MIN_SCORE``.

Spans are code points with an exclusive end.  A null text counts as empty;
rows are scanned one by one, whole, whatever their length or id.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches
from tidemark.sources.tables import load

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

#: How strongly a part of a name suggests a secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3, "credentials": 3,
    "token": 2, "apikey": 3, "privatekey": 3, "accesskey": 3, "auth": 2, "key": 1, "signature": 1,
}
MIN_SCORE = 4.0

_OPERATOR = re.compile(r"[:=]")
_ATOM = r"""(?:"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^\s"',;#+(){}\[\]]+)"""
_BINDING = re.compile(rf"""(?<!\w)(?<!\w[.-])([A-Za-z_][\w.-]*)["']?[ \t]*(:=|=>|=|:[ \t]|:)[ \t]*({_ATOM}(?:[ \t]*\+[ \t]*{_ATOM})*)""", re.ASCII)
_ATOMS = re.compile(_ATOM)
_NAME = re.compile(r"[A-Za-z_][^\s+]*\Z")
_VALUE = re.compile(rf"[ \t]*({_ATOM}(?:[ \t]*\+[ \t]*{_ATOM})*)")
_EQUALS = re.compile(r"(?<![=!<>:])=(?![=>])")
#: A name and what stands between its colon and the next equals sign.
_ANNOTATED = re.compile(r"""(?<!\w)(?<!\w[.-])([A-Za-z_][\w.-]*)["']?\??[ \t]*:(?!:)((?:::|[^:;#])+)\Z""", re.ASCII)
_TYPE = re.compile(r"""[ \t]*["']?[&*]?(?:'\w+[ \t]+)?[A-Za-z_][\w.:?!*]*(?:[ \t]*[|&][ \t]*[A-Za-z_][\w.:?!*]*)*["']?[ \t]*""", re.ASCII)
#: After a bare word: it is a function's name or a string's prefix, and no value.
_OPENERS = ("(", '"', "'")
_STRING = r"""[A-Za-z]{0,2}(?:\"{3}(?:[^"\\]|\\.|"(?!""))*"{3}|'{3}(?:[^'\\]|\\.|'(?!''))*'{3}|"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*')"""
_STRINGS = re.compile(_STRING, re.DOTALL)
#: A name, which may be a quoted subscript, and strings inside calls and brackets or on the next line.
_WRAPPED = re.compile(
    rf"""(?<!\w)(?<!\w[.-])([A-Za-z_][\w.-]*+)(?:["']?\])?["']?[ \t]*+(?::=|=>|=|:)(?:\s|\\\n|[\w.]*+[(\[])*+({_STRING}(?:[\s,+]+{_STRING})*)""", re.ASCII | re.DOTALL
)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", re.ASCII)


def name_score(name: str) -> int:
    """The sensitivity of a name written in any common style."""
    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
    return max((SENSITIVE.get(p, 0) for p in [*parts, *map("".join, zip(parts, parts[1:]))]), default=0)


def literal_score(text: str) -> float:
    """Up to 3 for a literal that looks generated: long enough, without
    spaces or marks of a placeholder, of several character classes and with
    little repetition."""
    if len(text) < 6 or re.search(r"\s|^\$|[<>{}]", text):
        return 0.0
    classes = sum(bool(re.search(p, text)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    _, counts = np.unique(list(text), return_counts=True)
    entropy = -float(np.sum(counts / len(text) * np.log2(counts / len(text))))
    return min(1.0, len(text) / 12) * (min(classes, 3) / 3 + min(entropy, 4) / 2)


def typed_values(text: str, start: int, end: int) -> dict[int, re.Match]:
    """The values of ``name: type = value`` in a line, by the name's place."""
    found, before = {}, start
    for equals in _EQUALS.finditer(text, start, end):
        name = _ANNOTATED.search(text, before, equals.start())
        before = equals.end()
        if name:
            # What a type has in brackets may be anything.
            opened, closed = re.search(r"[\[<]|\Z", name[2]).start(), max(map(name[2].rfind, "]>")) + 1
            outside = name[2][:opened] + name[2][closed:] if closed > opened else name[2]
            value = _VALUE.match(text, before, end)
            if value and _TYPE.fullmatch(outside) and (text[before - 2].isspace() or value[1][0] in "\"'"):
                found[name.start(1)] = value
    return found


def literals_of(value: list) -> list[tuple[int, int]]:
    """The distinct literals of a value, in order.  A value lists its literals
    and the values of names in it, so nothing is copied when names build on
    each other."""
    found, seen, waiting = [], set(), [value]
    while waiting:
        part = waiting.pop()
        if isinstance(part, tuple):
            found.append(part)
        elif id(part) not in seen:
            seen.add(id(part))
            waiting += reversed(part)
    return found


def assigned_secrets(text: str) -> set[tuple[int, int]]:
    """Spans of literals that reach a sensitive name."""
    known: dict[str, list] = {}
    types: set[str] = set()  # names that may be types, which no value after a colon refers to
    found, line_end = set(), -1
    for operator in _OPERATOR.finditer(text):
        if operator.start() <= line_end:
            continue
        line = text.rfind("\n", 0, operator.start()) + 1
        line_end = text.find("\n", operator.start())
        line_end = len(text) if line_end < 0 else line_end
        typed, at, taken = typed_values(text, line, line_end), line, set()
        while binding := _BINDING.search(text, at, line_end):
            name, operator_text, value = binding.groups()
            labels = operator_text[0] == ":" and operator_text != ":="
            at = binding.start(3) if labels and len(operator_text) > 1 and _NAME.match(value) else binding.end()
            span = binding.span(3)
            if binding.start(1) in typed:
                span, labels, at = typed[binding.start(1)].span(1), False, binding.end(2)
            parts: list = []
            for atom in _ATOMS.finditer(text, *span):
                if atom[0] in known and not (labels and atom[0] in types):
                    parts.append(known[atom[0]])
                elif atom[0][0] in "\"'" or text[atom.end() : atom.end() + 1] not in _OPENERS:
                    quoted = atom[0][0] in "\"'"
                    parts.append((atom.start() + quoted, atom.end() - quoted))
            known[name] = parts
            (types.add if span[0] in taken else types.discard)(name)
            taken.add(span[0])
            sensitivity = name_score(name)
            if sensitivity:
                literals = literals_of(parts)
                if sensitivity + literal_score("".join(text[a:b] for a, b in literals)) >= MIN_SCORE:
                    found.update(literals)
    return found


def wrapped_secrets(text: str) -> set[tuple[int, int]]:
    """Spans of strings that a sensitive name gets through a call, in brackets,
    with a prefix, in triple quotes or on the next line.  Each string counts
    for itself, as most of a call's arguments are no secrets."""
    found = set()
    for binding in _WRAPPED.finditer(text):
        if sensitivity := name_score(binding[1]):
            for string in _STRINGS.finditer(text, *binding.span(2)):
                opening = re.match("[A-Za-z]*(\"{3}|'{3}|[\"'])", string[0])
                start, end = string.start() + opening.end(), string.end() - len(opening[1])
                if sensitivity + literal_score(text[start:end]) >= MIN_SCORE:
                    found.add((start, end))
    return found


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of every span, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans + [(start, 3, end) for start, end in assigned_secrets(text) | wrapped_secrets(text)])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` per row, each span with ``kind``, ``start`` and ``end``."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches):
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return map_batches(rows, run, f"id {kind}, spans array<struct<kind: string, start: long, end: long>>")


def secrets_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each document: secrets per pattern, a digest of the pattern spans,
    and all spans."""
    found = scan_secrets(load(spark, table_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
