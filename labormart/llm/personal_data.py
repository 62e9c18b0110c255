"""Personal data in texts, also where it is disguised, with exact source spans.

Identifiers are searched twice: in the text as it is, and in a normalised form
in which look-alike letters, spelled digits and ``[at]``/``dot`` disguises are
undone.  The normalised form keeps, for every character, the source span it
came from, so each find maps back to the characters of the original text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from labormart.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Cyrillic and Greek letters that look like Latin ones, and the Latin ones.
LOOKALIKES = dict(zip("АВЕКМНОРСТХасеорхуіѕјԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaceopxyisjdABEZHIKMNOPTYXo"))
#: Full-width forms stand at a fixed distance from ASCII; a one-dot leader and an ideographic full stop serve as dots.
FOLD = str.maketrans(LOOKALIKES | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)} | {"\u2024": ".", "\u3002": "."})
FOLDED = re.compile("[" + "".join(re.escape(chr(c)) for c in FOLD) + "]")
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

_WORD = "|".join(DIGIT_WORDS)
_DOT = r"\s{0,3}[\[({<]\s?(?:dot|\.)\s?[\])}>]\s{0,3}|\s{1,3}dot\s{1,3}"
_AT = r"\s{0,3}[\[({<]\s?(?:at|@)\s?[\])}>]\s{0,3}|\s{1,3}at\s{1,3}(?=[a-z0-9-]+(?:" + _DOT + "))"
_SPELLED = rf"\b(?:{_WORD})(?:[\s-]{{1,3}}(?:{_WORD})){{2,}}\b"
DISGUISE = re.compile(rf"(?P<spelled>{_SPELLED})|(?P<at>{_AT})|(?P<dot>{_DOT})|(?P<hidden>[\u200b-\u200d\u2060\ufeff\u00ad]+)", re.I)
HINT = re.compile(rf"[\[({{<]\s?(?:at|@|dot|\.)\s?[\])}}>]|\sdot\s|{_SPELLED}|[\u200b-\u200d\u2060\ufeff\u00ad]", re.I)

Span = tuple[int, int, int]


def _is_octet(digits: str) -> bool:
    """Whether a number of any length is 255 at most."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or (len(digits) == 3 and digits <= "255")


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of ``EMAIL``, looked for around each ``@`` only."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        if found:
            yield found.span()
            done = found.end()
        at = text.find("@", max(done, at + 1))


def find(text: str) -> list[Span]:
    """``(start, kind, end)`` of plainly written identifiers, by start, then kind."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(map(_is_octet, m[0].split("."))):
                spans.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    spans.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 10 <= len(DIGIT.findall(m[0])) <= 15:
                    spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def normalise(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with disguises undone, and its pieces as (start in the result,
    start in the text, length in the text); letters are folded one to one."""
    folded = text.translate(FOLD) if FOLDED.search(text) else text
    out, pieces, size, at = [], [], 0, 0

    def add(new: str, start: int, end: int) -> None:
        nonlocal size
        if new:
            pieces.append((size, start, end - start))
            out.append(new)
            size += len(new)

    for m in DISGUISE.finditer(folded) if HINT.search(folded) else ():
        add(folded[at:m.start()], at, m.start())
        kind = m.lastgroup
        if kind == "spelled":
            for word in re.finditer(_WORD, m[0], re.I):
                add(DIGIT_WORDS[word[0].lower()], m.start() + word.start(), m.start() + word.end())
        elif kind != "hidden":
            add("@" if kind == "at" else ".", m.start(), m.end())
        at = m.end()
    add(folded[at:], at, len(folded))
    return "".join(out), pieces


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only in the normalised text, as spans of ``text``."""
    clear, pieces = normalise(text)
    if clear == text:
        return []
    begins = [p[0] for p in pieces]

    def source(at: int, last: bool) -> int:
        new, old, length = pieces[k := bisect_right(begins, at) - 1]
        width = (begins[k + 1] if k + 1 < len(begins) else len(clear)) - new
        return old + (at - new) + last if width == length else old + length * last

    spans = [(source(start, False), kind, source(end - 1, True)) for start, kind, end in find(clear)]
    return [s for s in spans if not any(s[0] < end and start < s[2] for start, _, end in plain)]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: how many plain identifiers of each kind it has, a
    digest of their spans, and all spans, disguised ones (``n_disguised``) included.

    Offsets count code points from 0, the end is exclusive.  NULL and empty
    texts have none, and very long ones are scanned whole, in time that grows with
    their length.  Repeated rows and rows without id each get a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                plain = [find(t) for t in texts]
                more = [find_disguised(t, p) for t, p in zip(texts, plain)]
                counts = {f"n_{kind}": pa.array([sum(s[1] == k for s in p) for p in plain], pa.int64()) for k, kind in enumerate(KINDS)}
                yield pa.record_batch({"doc_id": part.column("doc_id"), **counts,
                                       "base_sha256": pa.array([hashlib.sha256(_listed(p).encode()).hexdigest() for p in plain]),
                                       "spans": pa.array([_listed(p + m) for p, m in zip(plain, more)]),
                                       "n_disguised": pa.array(map(len, more), pa.int64())})

    columns = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, f"doc_id long, {columns}, base_sha256 string, spans string, n_disguised long")
