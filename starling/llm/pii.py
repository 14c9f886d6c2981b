"""Find and mask personal data by expanding anchors.

An Aho-Corasick automaton reads each text once and stops only at anchors: at-signs, digits,
URL schemes and identifier cues such as ``password``.  At each anchor a small parser walks to the
boundaries of the value and validates it (domain labels, octet range, check digits, digit count).
Text without anchors costs one pass of the automaton and nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Kinds in the order that breaks ties between spans with one start.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

LOCAL_CHARS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
NUMERIC_CHARS = "0123456789 ().+-"
NUMERIC = re.compile(r"[0-9 ().+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cues that introduce a credential or account number, and the parser of what follows each.
CUES = {"password": "password", "passwd": "password", "token": "secret", "secret": "secret",
        "api_key": "secret", "apikey": "secret", "iban": "iban"}
ASSIGNED = r"""["']?\s{0,3}[=:]\s{0,3}"""
PASSWORD = re.compile(ASSIGNED + r"""(?:"([^"\n]{8,})"|'([^'\n]{8,})'|["']?([^\s"'<>]{8,}))""")
SECRET = re.compile(ASSIGNED + r"""["']?([A-Za-z0-9_+/.~=-]{8,})""")
# Generated values have digits, capitals after small letters, or more letters than words have.
GENERATED = re.compile(r"[0-9]|[a-z][A-Z]|[A-Za-z]{20}")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]{2}[0-9]{2}")
IBAN_CHARS = re.compile(r"[A-Za-z0-9](?:[ \u00a0\u202f-]?[A-Za-z0-9])*")
# Characters of an account number by country.
IBAN_LENGTHS = {country: int(length) for length, countries in (x.split(":") for x in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV "
    "22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL "
    "24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM "
    "28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC "
    "33:RU").split()) for country in countries.split(",")}
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")
LOGIN_URL = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
SCHEME_CHARS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Span(NamedTuple):
    """A value found in a text: code points, end exclusive."""

    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Whether the two digits after the country are the check digits of the account number."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _iban(text: str, at: int) -> Iterator[Span]:
    """The first valid account number that starts within 32 characters, grouped or not."""
    for start in IBAN_START.finditer(text[at:at + 36]):
        # The longest number has 34 characters and a separator between any two.
        m = IBAN_CHARS.match(text, at + start.start(), at + start.start() + 68)
        places = [k for k in range(m.start(), m.end()) if text[k] not in " \u00a0\u202f-"]
        length = IBAN_LENGTHS.get(start[0][:2].upper(), len(text))
        if len(places) >= length:
            end = places[length - 1] + 1
            if (not text[end:end + 1].isalnum()
                    and passes_mod97("".join(text[k] for k in places[:length]))):
                yield Span(m.start(), 5, end)
                return


def _password(text: str, at: int) -> Iterator[Span]:
    """Any value of eight characters; people choose plain words too."""
    if m := PASSWORD.match(text, at):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(m[3].rstrip(".,;:)]}"))
        if end - start >= 8:
            yield Span(start, 5, end)


def _secret(text: str, at: int) -> Iterator[Span]:
    """A generated value of eight characters or more, not a word of the sentence."""
    if m := SECRET.match(text, at):
        value = m[1].rstrip(".")
        if len(value) >= 8 and GENERATED.search(value):
            yield Span(m.start(1), 5, m.start(1) + len(value))


CUE_PARSERS = {"password": _password, "secret": _secret, "iban": _iban}


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "number")
    found.add_word("@", "at")
    found.add_word("://", "scheme")
    found.add_word("AKIA", "key")
    for cue, parser in CUES.items():
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, parser)
    found.make_automaton()
    return found


def _numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """Addresses, cards and phones in a stretch of digits and separators."""
    for m in IP.finditer(text, start, end):
        if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")):
            yield Span(m.start(), 1, m.end())
    for m in CARD.finditer(text, start, end):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield Span(m.start(), 2, m.end())
    for m in PHONE.finditer(text, start, end):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            yield Span(m.start(), 3, m.end())


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """All spans of a text in order of start, then kind."""
    spans: list[Span] = []
    numbers_end = email_end = last_at = 0
    for at, anchor in automaton.iter(text):
        if anchor == "number":
            if at < numbers_end:
                continue
            start = numbers_end + len(text[numbers_end:at].rstrip(NUMERIC_CHARS))
            numbers_end = NUMERIC.match(text, at).end()
            if numbers_end - start > 6:
                spans.extend(_numbers(text, start, numbers_end))
        elif anchor == "at":
            local = text[max(email_end, last_at):at]
            size = len(local) - len(local.rstrip(LOCAL_CHARS))
            last_at = at + 1
            if size and (m := DOMAIN.match(text, at + 1)):
                email_end = m.end()
                spans.append(Span(at - size, 0, email_end))
        elif anchor == "scheme":
            if m := LOGIN_URL.match(text, at - 2):
                before = text[max(0, at - 12):at - 2]
                size = len(before) - len(before.rstrip(SCHEME_CHARS))
                spans.append(Span(at - 2 - size, 4, m.end()))
        elif anchor == "key":
            if m := ACCESS_KEY.match(text, at - 3):
                spans.append(Span(at - 3, 5, m.end()))
        else:
            spans.extend(CUE_PARSERS[anchor](text, at + 1))
    return sorted(set(spans))


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping ones as one."""
    out, at = [], 0
    for span in spans:
        if span.start >= at:
            out += text[at:span.start], f"[{KINDS[span.kind].upper()}]"
        at = max(at, span.end)
    return "".join([*out, text[at:]])


SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def find_pii(docs: DataFrame) -> DataFrame:
    """doc_id and the spans of each whole text, as (kind, start, end) in order of start.

    Needs columns doc_id and text and ignores others.  A null text counts as empty and has no
    spans; repeated rows give repeated results; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))
        for batch in it:
            found = [[(KINDS[s.kind], s.start, s.end) for s in find_spans(x.as_py() or "", automaton)]
                     for x in batch.column(1)]
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)],
                                             ["doc_id", "spans"])

    return docs.mapInArrow(batches, f"doc_id {id_type}, spans {SPANS_TYPE}")


def mask_pii(docs: DataFrame) -> DataFrame:
    """The documents with personal data in text masked; n_chars, if there, follows the new text.

    Every other column and row stays as it is; a null text stays null.
    """
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in it:
            names = batch.schema.names
            texts = [None if (x := v.as_py()) is None else mask(x, find_spans(x, automaton))
                     for v in batch.column("text")]
            columns = dict(zip(names, batch.columns, strict=True))
            columns["text"] = pa.array(texts, pa.string())
            if "n_chars" in columns:
                kept = columns["n_chars"]
                columns["n_chars"] = pa.array(
                    [n.as_py() if x is None else len(x) for x, n in zip(texts, kept, strict=True)],
                    kept.type)
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(batches, T.StructType(docs.schema.fields))
