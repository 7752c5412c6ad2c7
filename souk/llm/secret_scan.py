"""Secrets in source code, configuration and prose.

Three shapes are always reported: a value assigned to a word like "password" (assign), cloud access keys (access) and long runs of
hexadecimal digits (hex). An assign span ends at the first special character; a value that goes on is reported whole as a literal too.
Secrets also hide behind other names. So texts that mention a sensitive name anywhere are lexed into assignments of names to
literals or to other names, in the syntax of common languages and configuration files: keys and subscripts, declared types, macros,
comments before the value, raw and triple quotes, authorization schemes. Literals are carried along such constants, and each is scored by the most sensitive name it reaches
and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# how sensitive a name is, by the whole words in it: "token" says nothing about "tokenizer"
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "apikey": 1.0, "api_key": 1.0,
    "private_key": 1.0, "access_key": 1.0, "credential": 0.9, "credentials": 0.9, "authorization": 0.9, "auth": 0.6, "signature": 0.6,
}
# the words of a name are joined by "_", "-" or a capital letter; without "-" and "_", all spellings are the same in lower case
_PARTS = {part.replace("_", "") for part in SENSITIVE}
THRESHOLD = 0.6
# What can be assigned to: a name, the key of a subscript or an entry, or a macro. Quantifiers are possessive, so long runs cost one pass.
_TARGET = re.compile(
    r"""(?<![\w.-])(?:
        \#[ \t]*+define[ \t]++(?P<macro>\w++)(?=[ \t])
      | define\([ \t]*+["'](?P<constant>\w++)["'][ \t]*+,
      | (?P<name>[A-Za-z_][\w.-]*+)["']?(?:[ \t]++string\b)?[ \t]*+(?:\]|\[\w*+\])?[?!]?[ \t]*+(?::=|=>|=(?!=)|(?P<colon>:))
    )""", re.ASCII | re.VERBOSE)
# a declared type between the colon and the value: str, string | null, Optional[str], &'static str
_TYPE = re.compile(r"""[ \t]*+&?(?:'\w++[ ])?[A-Za-z_][\w.]*+(?:[<\[][\w.,<>\[\] |]*+)?(?:[ ]?\|[ ]?[\w.]++)*+[?!*]?[ \t]*+=(?![=>])""", re.ASCII)
# what may stand before the characters of a value: a comment, the prefix of a string, its quotes, an authorization scheme
_OPENING = re.compile(r"""[ \t]*+(?:/\*[^*\n]*+\*/[ \t]*+)?(?:[rbuf]{1,2}(?=["']))?("{3}|'{3}|["'`]?)(?:(?:bearer|basic|token)[ \t]++)?""", re.IGNORECASE)
# the whole of a value, by the quote before it, and without one
_VALUES = {quote: re.compile(rf"""(?:[^{quote}\\\s]|\\\S)*+""") for quote in "\"'`"}
_BARE = re.compile(r"""[^\s"',;(){}\[\]]+""")
_NAME = re.compile(r"[A-Za-z_][\w.]*", re.ASCII)

Span = tuple[str, int, int]
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def sensitivity(name: str) -> float:
    words = "_".join(re.findall(r"[A-Z]*[a-z]+|[A-Z]+", name)).lower()
    return max((score for part, score in SENSITIVE.items() if f"_{part}_" in f"_{words}_"), default=0.0)


def randomness(literal: str) -> float:
    """From 0 for one repeated character to 1 for four bits of entropy a character and more."""
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    return min(1.0, entropy / 4)


def _assignments(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """(name, start, end, quoted) of each value without blanks that is assigned to a name; a value without quotes is taken whole."""
    word = range(0)
    for m in _TARGET.finditer(text):
        declared = m["colon"] and _TYPE.match(text, m.end())
        opening = _OPENING.match(text, declared.end() if declared else m.end())
        quote, start = opening[1], opening.end()
        if start in word[1:]:
            continue
        value = _VALUES[quote[0]].match(text, start) if quote else _BARE.match(text, start)
        if value and not quote:
            word = range(start, value.end())
        # a string that goes on after a blank is prose, and a word before a bracket is a call
        if value and (text.startswith(quote, value.end()) if quote else not text.startswith("(", value.end())):
            yield m["macro"] or m["constant"] or m["name"], start, value.end(), bool(quote)


def assigned_secrets(text: str) -> list[Span]:
    """Literals of 8 or more characters without blanks that reach a sensitive name, directly or through other constants."""
    literals: dict[str, list[tuple[int, int]]] = {}
    flows: dict[str, set[str]] = {}
    for name, start, end, quoted in _assignments(text):
        if not quoted and _NAME.fullmatch(text, start, end):
            flows.setdefault(text[start:end], set()).add(name)
        if end - start >= 8 and (quoted or re.search(r"\d", text[start:end])):
            literals.setdefault(name, []).append((start, end))
    found = []
    for name, spans in literals.items():
        reached, waiting = {name}, [name]
        while waiting:
            new = flows.get(waiting.pop(), set()) - reached
            reached |= new
            waiting += new
        score = max(map(sensitivity, reached))
        found += [("literal", a, b) for a, b in spans if score * randomness(text[a:b]) >= THRESHOLD]
    return found


def _value_end(text: str, start: int) -> int:
    """Where the value that starts at `start` ends: at its closing quote, or at a blank or a delimiter if it has no quotes."""
    return _VALUES.get(text[start - 1], _BARE).match(text, start).end()


def scan_text(text: str) -> list[Span]:
    """All secrets of one text as (kind, start, end) in code points, by start and then in the order of `KINDS`."""
    plain, found = text.lower().replace("-", "").replace("_", ""), []
    if any(part in plain for part in _PARTS):
        assigned = [m for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        spans = [("assign", *m.span()) for m in assigned] + [("literal", m.start(2), _value_end(text, m.start(2))) for m in assigned]
        reached = 0
        for kind, start, end in sorted(spans + assigned_secrets(text), key=lambda x: (x[1], -x[2], x[0])):
            # a literal inside of another span adds nothing
            if kind == "assign" or end > reached:
                found.append((kind, start, end))
            reached = max(reached, end)
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans) of every row; spans is an array of (kind, start, end). NULL and empty texts have none.

    Ids are returned as they are, repeated or NULL; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in scan_text(x.as_py() or "")] for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], names=["id", "spans"])

    return docs.select(F.col(id_column).cast("bigint"), text_column).mapInArrow(find, "id bigint, spans array<struct<kind string, start int, end int>>")


def redact(docs: DataFrame, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """`docs` with every secret in `text_column` replaced by `mark`; overlapping secrets get one mark. All rows and columns stay."""
    place = docs.columns.index(text_column)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for x in batch.column(place):
                text, out, at = x.as_py(), [], 0
                for _, start, end in scan_text(text or ""):
                    if start >= at:
                        out += [text[at:start], mark]
                    at = max(at, end)
                texts.append("".join([*out, text[at:]]) if out else text)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(replace, docs.schema)
