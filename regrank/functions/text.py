"""Text cleaning expressions.

Raw extracts carry padded names, blank fields, ordinal period markers such as
``2º`` and missing-value tokens.  Everything here is a native Column
expression so that it stays inside whole-stage code generation; the only
Python is :func:`normalize_name`, which runs on header names (metadata), never
on data rows.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that mean "no value" in count columns (compared case-insensitively,
# after trimming).
NULL_TOKENS = ("", "na", "n/a", "null")

# Suffix that marks a conglomerate in bank complaint names.
CONGLOMERATE_MARKER = " (conglomerado)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed(col: str | Column) -> Column:
    """Spaces removed at both ends; NULL stays NULL and '' stays ''."""
    return F.trim(_c(col))


def blank_to_null(col: str | Column) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    return F.nullif(F.trim(_c(col)), F.lit(""))


def null_token_to_null(col: str | Column) -> Column:
    """Trimmed text, NULL when it is empty or a missing-value token."""
    t = F.trim(_c(col))
    return F.when(F.lower(t).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def first_char_int(col: str | Column) -> Column:
    """First character of the trimmed text as an integer ('2º' -> 2)."""
    return F.nullif(F.substring(F.trim(_c(col)), 1, 1), F.lit("")).cast("int")


def first_digit_run(col: str | Column, dtype: str = "bigint") -> Column:
    """First run of digits in the text ('2º trimestre' -> 2); NULL without one."""
    return F.nullif(F.regexp_extract(_c(col), r"(\d+)", 1), F.lit("")).cast(dtype)


def strip_marker(col: str | Column, marker: str = CONGLOMERATE_MARKER) -> Column:
    """Removes every occurrence of the marker, case-sensitively."""
    return F.replace(_c(col), F.lit(marker), F.lit(""))


def starts_with_any(col: str | Column, prefixes: tuple[str, ...]) -> Column:
    """True when the text starts with one of the prefixes (case-sensitive)."""
    c = _c(col)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.coalesce(c.startswith(p), F.lit(False))
    return cond


def bucket_category(col: str | Column, prefixes: tuple[str, ...]) -> Column:
    """'Top' when the category starts with a prefix, else 'Demais' (NULL too)."""
    return F.when(starts_with_any(col, prefixes), F.lit("Top")).otherwise(F.lit("Demais"))


def normalize_name(name: str | None) -> str | None:
    """Normalizes a raw header name into a column name.

    Unicode NFKD, non-ASCII characters dropped, every run of characters other
    than ASCII letters and digits becomes '_', '_' stripped at both ends, lower
    case.  'Instituição financeira' -> 'instituicao_financeira'.
    """
    if name is None:
        return None
    s = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()


def _latin1_folding() -> tuple[str, str, dict[str, str]]:
    """How NFKD plus dropping non-ASCII rewrites each character U+0080..U+00FF.

    Returns (characters mapped to one character, their images followed by
    nothing for characters that vanish, characters mapped to several).
    Derived from ``unicodedata``, so it agrees with :func:`normalize_name`.
    """
    one_from, one_to, gone, many = [], [], [], {}
    for cp in range(0x80, 0x100):
        ch = chr(cp)
        folded = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")
        if len(folded) == 1:
            one_from.append(ch)
            one_to.append(folded)
        elif not folded:
            gone.append(ch)
        else:
            many[ch] = folded
    return "".join(one_from) + "".join(gone), "".join(one_to), many


_FOLD_FROM, _FOLD_TO, _FOLD_MANY = _latin1_folding()


def fold_to_ascii(col: str | Column) -> Column:
    """NFKD decomposition with non-ASCII characters dropped, as a native expression.

    Exact for Latin-1 text (every character below U+0100 maps through a
    fixed table); any other non-ASCII character is dropped, as NFKD followed
    by the ASCII filter would do for combining marks.
    """
    c = _c(col)
    for ch, rep in _FOLD_MANY.items():
        c = F.replace(c, F.lit(ch), F.lit(rep))
    c = F.translate(c, _FOLD_FROM, _FOLD_TO)
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


def normalize_name_col(col: str | Column) -> Column:
    """:func:`normalize_name` as a native expression, exact for Latin-1 text.

    Header lines are decoded from Latin-1, so :func:`fold_to_ascii` matches
    the NFKD step exactly.
    """
    c = fold_to_ascii(col)
    c = F.regexp_replace(c, r"[^0-9A-Za-z]+", "_")
    return F.lower(F.regexp_replace(c, r"^_+|_+$", ""))


def clean_header_name(raw: str) -> str:
    """A header cell as written: spaces trimmed, surrounding quotes removed."""
    s = raw.strip(" ")
    if len(s) >= 2 and s.startswith('"') and s.endswith('"'):
        s = s[1:-1]
    return s.strip(" ")


def spoken_words(text: str) -> list[str]:
    """Runs of letters or digits, without case and accents."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text.casefold()) if unicodedata.category(c) != "Mn")
    return re.findall(r"[^\W_]+", plain)
