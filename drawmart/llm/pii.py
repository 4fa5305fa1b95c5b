"""Find personal data in texts, disguised or not, at exact source positions.

Plain identifiers are matched in the text as it stands. For disguised ones a
transducer rewrites the text: look-alike letters become ASCII, invisible
characters go, spelled digits become digits, and written-out "at", "dot" and
"plus" become signs. Every piece of the rewritten text knows the source
characters it came from, so what the same matchers find there is mapped back
to the original positions.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawmart.llm.corpus import read_corpus

KINDS = ("email", "ip", "card", "phone")

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("disguised", T.BooleanType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("disguised", pa.bool_())]))

# Spelled digits in English, German, French and Spanish.
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4",
    "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4",
    "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
# Cyrillic and Greek letters that look like Latin ones, and other signs for @ . + -
LOOK_ALIKES = dict(zip(
    "аеорсухіјѕԁһԛԝьАВЕКМНОРСТУХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορυχ•․。﹒﹫﹢‐‑‒–—−⁃",
    "aeopcyxijsdhqwbABEKMHOPCTYXIJSABEZHIKMNOPTYXaivopux....@+-------", strict=True))
LOOK_ALIKES |= {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}  # full-width forms
LOOK_ALIKES |= {chr(zero + d): str(d) for zero in (0x660, 0x6F0, 0x966) for d in range(10)}
LOOK_ALIKES |= {c: " " for c in "   "}
INVISIBLE = "­​‌‍⁠﻿"

_NUMBERS = re.compile(r"[0-9+][0-9().+\x20-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")

_DIGIT = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_ODD = re.compile("[" + re.escape("".join(LOOK_ALIKES) + INVISIBLE) + "]")
# Four spelled digits in a row at least; a single "one" is ordinary prose.
_SPELLED = re.compile(rf"\b(?:{_DIGIT})(?:[\s.,-]{{1,3}}(?:{_DIGIT}|[0-9]+)){{3,}}\b", re.I)
_SPELLED_PART = re.compile(rf"{_DIGIT}|[0-9]+", re.I)
_SPELLED_WORDS = frozenset(w + end for w in DIGIT_WORDS for end in ("", ",", "."))
# Written-out signs: a text that holds one of the first strings is searched for the pattern.
_SIGNS = (
    ("([{<", re.compile(r"[\[({<]\s{0,3}(?:at|@)\s{0,3}[\])}>]", re.I), "@"),
    ("([{<", re.compile(r"[\[({<]\s{0,3}(?:dot|punkt|point|punto|\.)\s{0,3}[\])}>]", re.I), "."),
    (("dot", "punkt"), re.compile(r"(?<=[A-Za-z0-9])\s{1,3}(?:dot|punkt)\s{1,3}(?=[A-Za-z0-9])", re.I), "."),
    # A bare "at" stands before a name that goes on with a dot and another name, and that is no web host.
    (("at",), re.compile(r"(?<=[A-Za-z0-9])\s{1,3}at\s{1,3}(?!www\.)(?=[A-Za-z0-9-]+\.[A-Za-z]{2,})", re.I), "@"),
    (("plus",), re.compile(rf"\bplus\s{{1,3}}(?=[0-9]|(?:{_DIGIT})\b)", re.I), "+"),
)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    free = 0  # where the last address ended
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Undisguised identifiers as (kind, start, end), by kind and then position.

    Matches of one kind never overlap; a match that fails its check (an address
    part over 255, a wrong check digit, too few or many digits) is dropped.
    """
    found = {k: [] for k in KINDS}
    if "@" in text:
        found["email"] += _emails(text)
    for run in _NUMBERS.finditer(text):  # any numeric identifier lies in one such run
        part, at = run[0], run.start()
        for m in _IP.finditer(part):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                found["ip"].append(("ip", at + m.start(), at + m.end()))
        for m in _CARD.finditer(part):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found["card"].append(("card", at + m.start(), at + m.end()))
        for m in _PHONE.finditer(part) if "+" in part else ():
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                found["phone"].append(("phone", at + m.start(), at + m.end()))
    return [s for k in KINDS for s in found[k]]


class Rewritten:
    """A text and, for each of its pieces, the stretch of source text it stands for."""

    def __init__(self, text: str):
        self.text, self.starts, self.source = text, [0], [(0, len(text), True)]

    def replace(self, changes: list[tuple[int, int, str]]) -> None:
        """Put new strings for stretches (start, end, new) of the current text."""
        if not changes:
            return
        parts, starts, source, out, at = [], [], [], 0, 0

        def keep(a: int, b: int) -> None:
            nonlocal out
            i = bisect_right(self.starts, a) - 1
            while a < b:
                end = min(b, self.starts[i + 1] if i + 1 < len(self.starts) else len(self.text))
                s, e, exact = self.source[i]
                if end > a:
                    starts.append(out)
                    source.append((s + a - self.starts[i], s + end - self.starts[i], True) if exact else (s, e, False))
                    parts.append(self.text[a:end])
                    out += end - a
                a, i = end, i + 1

        for start, end, new in changes:
            keep(at, start)
            if new:
                starts.append(out)
                source.append((self.origin(start)[0], self.origin(end - 1)[1], False))
                parts.append(new)
                out += len(new)
            at = end
        keep(at, len(self.text))
        self.text, self.starts, self.source = "".join(parts), starts, source

    def origin(self, i: int) -> tuple[int, int]:
        """The source stretch of the character at ``i``."""
        k = bisect_right(self.starts, i) - 1
        s, e, exact = self.source[k]
        return (s + i - self.starts[k], s + i - self.starts[k] + 1) if exact else (s, e)


def _widened(text: str, start: int, end: int) -> tuple[int, int]:
    """The stretch with up to three white-space characters on each side."""
    for _ in range(3):
        start -= start > 0 and text[start - 1].isspace()
        end += end < len(text) and text[end].isspace()
    return start, end


def _joined_digits(run: str, at: int) -> Iterator[tuple[int, int, str]]:
    """Changes that turn the spelled digits of a run at ``at`` into digits, without white space between single ones."""
    end, single = 0, False  # of the part before
    for m in _SPELLED_PART.finditer(run):
        digits = DIGIT_WORDS.get(m[0].lower(), m[0])
        if single and len(digits) == 1 and run[end:m.start()].isspace():
            yield at + end, at + m.start(), ""
        if digits != m[0]:
            yield at + m.start(), at + m.end(), digits
        end, single = m.end(), len(digits) == 1


def _is_account(text: str, end: int) -> bool:
    """Whether the word that ends at ``end`` looks like an account's name: letters with a digit, dot or underscore.

    Ordinary words stand before "at" in prose ("visit us at example.org").
    """
    start = end
    while start and text[start - 1] in _LOCAL:
        start -= 1
    word = text[start:end].strip(".-%+")
    return any(c.isalpha() for c in word) and any(c in "._" or c.isdigit() for c in word)


def rewrite(text: str) -> Rewritten | None:
    """The text without disguises, or None if it has none."""
    out = Rewritten(text)
    if not text.isascii():
        out.replace([(m.start(), m.end(), LOOK_ALIKES.get(m[0], "")) for m in _ODD.finditer(text)])
    low = out.text.lower()
    for needles, pattern, sign in _SIGNS:
        if any(n in low for n in needles):
            out.replace([(*(m.span() if sign == "+" else _widened(out.text, *m.span())), sign)
                         for m in pattern.finditer(out.text) if needles != ("at",) or _is_account(out.text, m.start())])
    if not _SPELLED_WORDS.isdisjoint((low.replace("-", " ") if "-" in low else low).split()):
        out.replace([change for r in _SPELLED.finditer(out.text) for change in _joined_digits(r[0], r.start())])
    return None if out.text == text else out


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """All identifiers as (kind, start, end, disguised), by kind and then start.

    A disguised one is added only where no undisguised one of its kind lies.
    """
    spans = [(*s, False) for s in plain_spans(text)]
    clear = rewrite(text)
    if clear is None:
        return spans
    plain = {k: [s for s in spans if s[0] == k] for k in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the last disguised one of each kind ended
    for kind, start, end in plain_spans(clear.text):
        s, e = clear.origin(start)[0], clear.origin(end - 1)[1]
        # Those of one kind never overlap, so the last to begin before the end decides.
        before = bisect_left(plain[kind], e, key=lambda x: x[1])
        if s >= free[kind] and not (before and plain[kind][before - 1][2] > s):
            spans.append((kind, s, e, True))
            free[kind] = e
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str) -> str:
    """The text with every identifier replaced by its kind, as in ``<email>``."""
    out, at = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if end > at:
            out += [text[at:max(at, start)], f"<{kind}>" if start >= at else ""]
            at = end
    return "".join(out) + text[at:]


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    return pa.array([[{"kind": k, "start": s, "end": e, "disguised": d} for k, s, e, d in find_spans(t or "")]
                     for t in texts.to_pylist()], _ARROW_SPANS)


@F.arrow_udf(T.StringType())
def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([t and redact(t) for t in texts.to_pylist()], pa.string())


def personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``spans`` of every row: kind, start, end (exclusive, in code points), disguised.

    A null or empty text has no spans; repeated rows give repeated results;
    other columns are ignored.
    """
    return docs.select(docs[key], _spans(docs[text]).alias("spans"))


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with identifiers in the text column replaced by their kind; null stays null."""
    return docs.withColumn(text, _redacted(docs[text]))


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = personal_data(read_corpus(spark, base))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    return (found.withColumn("plain", plain)
            .select("doc_id",
                    *[_count("plain", k).alias(f"n_{k}") for k in KINDS],
                    F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"),
                    _listed(F.col("spans")).alias("spans")))
