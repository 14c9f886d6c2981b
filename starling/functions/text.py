"""String normalization as native Spark expressions.

The cleaning rules were written for one cell at a time; here each is a ``Column`` expression, so a
whole column is normalized inside whole-stage codegen with no Python in the hot path.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from starling.config import MISSING_TOKENS

# Characters that Python's str.strip() and str.isspace() treat as whitespace.
WHITESPACE = "".join(
    chr(cp)
    for cp in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
# The same set as the body of a Java regex character class.
_WS_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}"
)

# Letters whose ASCII spelling is not a decomposition: they fold to two letters or to a
# different base letter.
_SPECIAL_FOLDS = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
    "đ": "d", "Đ": "D", "ð": "d", "Ð": "D", "ł": "l", "Ł": "L", "þ": "th", "Þ": "TH",
    "ı": "i", "ħ": "h", "Ħ": "H", "ŧ": "t", "Ŧ": "T", "ŀ": "l", "Ŀ": "L",
}


def _build_fold_tables() -> tuple[str, str, dict[str, str]]:
    """One-to-one folds for ``translate`` and multi-letter folds for ``replace``.

    Rule: a Latin code point (U+00A0-U+024F and U+1E00-U+1EFF) whose compatibility decomposition,
    once combining marks are dropped, is plain ASCII folds to that ASCII text.  Unicode spaces fold
    to a plain space.
    """
    src, dst, multi = [], [], {}
    ranges = list(range(0xA0, 0x250)) + list(range(0x1E00, 0x1F00))
    for cp in ranges:
        ch = chr(cp)
        if ch in _SPECIAL_FOLDS:
            continue
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if base == ch or not base or not base.isascii():
            continue
        if base.isspace() and not ch.isspace():
            continue  # a free-standing accent is punctuation, not a space
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        else:
            multi[ch] = base
    for ch in WHITESPACE:
        if ch not in " \t\n\r\x0b\x0c" and ch not in src:
            src.append(ch)
            dst.append(" ")
    for ch, text in _SPECIAL_FOLDS.items():
        if len(text) == 1:
            src.append(ch)
            dst.append(text)
        else:
            multi[ch] = text
    return "".join(src), "".join(dst), multi


_FOLD_FROM, _FOLD_TO, _FOLD_MULTI = _build_fold_tables()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_tokens(c: Column | str) -> Column:
    """NULL when the cell is a missing-value token, else the cell unchanged."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tab, CR, LF, no-break space, ...)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_token(c: Column | str) -> Column:
    """Strip and lower-case an id, status or type."""
    return F.lower(strip(c))


def ascii_fold(c: Column | str) -> Column:
    """Fold accented Latin letters to ASCII ('São' -> 'Sao', 'ß' -> 'ss', no-break space -> ' ').

    Non-Latin scripts are left as they are; the city rule deletes them afterwards.
    """
    out = F.translate(_col(c), _FOLD_FROM, _FOLD_TO)
    for ch, text in _FOLD_MULTI.items():
        out = F.replace(out, F.lit(ch), F.lit(text))
    return out


def normalize_city(c: Column | str) -> Column:
    """Strip, fold to ASCII, lower-case, keep only a-z and whitespace, make whitespace runs one
    space, capitalize each word.  There is deliberately no final strip: 'rio 2' gives 'Rio '."""
    s = F.lower(ascii_fold(strip(c)))
    s = F.regexp_replace(s, f"[^a-z{_WS_CLASS}]", "")
    s = F.regexp_replace(s, f"[{_WS_CLASS}]+", " ")
    return F.initcap(s)


def normalize_state(c: Column | str) -> Column:
    """Strip, upper-case, keep only A-Z and whitespace (no accent folding)."""
    return F.regexp_replace(F.upper(strip(c)), f"[^A-Z{_WS_CLASS}]", "")


def normalize_zip(c: Column | str) -> Column:
    """Keep the digits and left-pad with zeros to five; longer values are never cut."""
    d = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.lpad(d, F.greatest(F.length(d), F.lit(5)), "0")


def pad_zip(c: Column | str) -> Column:
    """Staging zip: the first five characters, left-padded with zeros when shorter."""
    return F.lpad(_col(c).cast("string"), 5, "0")


# Code point ranges deleted from review text: U+24C2-U+1F251 (which also covers CJK text),
# U+1F300-U+1F64F and U+1F680-U+1F6FF.  Emoji from U+1F900 on are kept.
_EMOJI_RANGES = r"[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]+"


def strip_emoji(c: Column | str) -> Column:
    """Delete the emoji code point ranges (and, with them, CJK text)."""
    return F.regexp_replace(_col(c), _EMOJI_RANGES, "")


def scrub_text(c: Column | str) -> Column:
    """Turn each double quote, CR, LF and tab into a space, then strip; inner runs are kept."""
    return strip(F.regexp_replace(_col(c), '["\r\n\t]', " "))
