"""Semicolon-separated Latin-1 bodies held in a binary column, parsed on executors.

Fetched responses and landed files arrive as rows with a ``binary`` body
(one row per HTTP response or per file).  Their headers drift: columns are
reordered, quoted, renamed with accents or followed by a blank column.  The
parser therefore never assigns values by position across bodies:

1. the header line of each body (decoded from a bounded prefix) is cleaned
   and normalized into column names with plain string functions (accents
   folded with a character table, see ``normalize_name_col``);
2. for every wanted column, its position in that body's header is computed
   once per body;
3. data lines are exploded and split natively with a quote-aware regular
   expression, and each wanted column takes the field at its own position.

Everything is JVM code in one pass; no rows or schemas reach the driver,
and bodies with new layouts need no new plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regrank.functions.text import fold_to_ascii, normalize_name_col

LATIN1 = "ISO-8859-1"

# With ';' put in front of a line, every field is a ';' and then either a
# double-quoted string (quotes doubled inside) that ends the field, or whatever
# stands before the next ';'.  Possessive repeats keep long fields off the stack.
FIELD_PATTERN = r';("[^"]*+(?:""[^"]*+)*+"(?=;|$)|[^;]*+)'

# One header cell, after the same ';': optional spaces, then either a
# double-quoted name (spaces inside the quotes trimmed) or a bare name.
CELL_PATTERN = r'; *(?:" *([^;"]*?) *"|([^;]*?)) *(?=;|$)'


def decoded(body: str | Column, charset: str = LATIN1) -> Column:
    """Body bytes as text."""
    b = F.col(body) if isinstance(body, str) else body
    return F.decode(b, charset)


def first_line(text: Column) -> Column:
    """The first line of a text, without a trailing carriage return."""
    return F.regexp_replace(F.substring_index(text, "\n", 1), "\r$", "")


def header_line(body: str | Column, charset: str = LATIN1) -> Column:
    """The header line of a body: all text before the first line break."""
    return first_line(decoded(body, charset))


def clean_header(line: Column) -> Column:
    """The header line with every cell's quotes removed and spaces trimmed, ';'-separated.

    Built from plain string functions (no lambdas), so repeated uses are
    identical expressions that Spark evaluates once.
    """
    framed = F.regexp_replace(F.concat(F.lit(";"), line), CELL_PATTERN, ";$1$2")
    return F.regexp_replace(framed, "^;", "")


def header_cells_at(body: str | Column, charset: str = LATIN1) -> Column:
    """Header cells in position order: quotes removed, trimmed (blanks kept)."""
    return F.split(clean_header(header_line(body, charset)), ";")


def header_cells(body: str | Column, charset: str = LATIN1) -> Column:
    """Header names as written, blank names dropped."""
    return F.array_remove(header_cells_at(body, charset), "")


def has_header(body: str | Column, name: str, charset: str = LATIN1) -> Column:
    """True when the header has a cell named exactly ``name``."""
    framed = F.concat(F.lit(";"), clean_header(header_line(body, charset)), F.lit(";"))
    return F.instr(framed, f";{name};") > 0


def normalized_header(body: str | Column, charset: str = LATIN1) -> Column:
    """Normalized column names of the header cells, in position order (blanks kept as '')."""
    return F.split(normalize_line(clean_header(header_line(body, charset))), ";")


def normalize_line(line: Column) -> Column:
    """:func:`normalize_name_col` applied to each ';'-separated cell of a line at once."""
    c = fold_to_ascii(line)
    c = F.regexp_replace(c, r"[^0-9A-Za-z;]+", "_")
    c = F.regexp_replace(c, r"_*;_*", ";")
    return F.lower(F.regexp_replace(c, r"^_+|_+$", ""))


def data_lines(text: Column) -> Column:
    """Non-empty lines after the header (CRLF or LF endings)."""
    lines = F.split(text, "\r?\n")
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    return F.array_remove(rest, "")


def line_count(text: Column) -> Column:
    """Number of non-empty data lines."""
    return F.size(data_lines(text)).cast("bigint")


def normalized_name(name: Column) -> Column:
    """Normalized column name of one raw header name."""
    return normalize_name_col(name)


def other_columns(df: DataFrame, body: str, known: Sequence[str], charset: str = LATIN1) -> list[str]:
    """Normalized header names that the bodies have beside the ``known`` ones, in name order."""
    names = df.select(F.explode(F.array_distinct(normalized_header(body, charset))).alias("name")).distinct()
    return sorted(r.name for r in names.where((F.col("name") != "") & ~F.col("name").isin(*known)).collect())


def explode_delimited(df: DataFrame, body: str, columns: Sequence[str],
                      keep: Sequence[str | Column] = (), charset: str = LATIN1) -> DataFrame:
    """One row per non-empty data line of every body.

    ``columns`` are normalized column names; each takes the field under the
    header cell with that normalized name in its own body (NULL when the body
    has no such column).  Values are kept as written: untrimmed, with empty
    fields as ''.  ``keep`` columns of ``df`` are carried to every line.
    """
    keep_cols = [F.col(k) if isinstance(k, str) else k for k in keep]
    # Positions come from the unfiltered header: a blank cell still takes a field.
    bodies = df.select(*keep_cols, decoded(body, charset).alias("__text"),
                       normalized_header(body, charset).alias("__hdr"))
    keep_names = [c for c in bodies.columns if c not in ("__text", "__hdr")]
    positions = [F.array_position(F.col("__hdr"), c).cast("int").alias(f"__p{i}") for i, c in enumerate(columns)]
    lines = bodies.select(*[F.col(f"`{k}`") for k in keep_names], *positions,
                          F.explode(data_lines(F.col("__text"))).alias("__line"))
    fields = lines.select(*[F.col(f"`{k}`") for k in keep_names],
                          *[F.col(f"__p{i}") for i in range(len(columns))],
                          F.regexp_extract_all(F.concat(F.lit(";"), "__line"), F.lit(FIELD_PATTERN), F.lit(1)).alias("__fields"))
    values = []
    for i, c in enumerate(columns):
        raw = F.try_element_at(F.col("__fields"), F.col(f"__p{i}"))
        values.append(F.when(F.col(f"__p{i}") > 0, _unquote(raw)).alias(c))
    return fields.select(*[F.col(f"`{k}`") for k in keep_names], *values)


def _unquote(field: Column) -> Column:
    """Removes enclosing double quotes and undoubles inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def layout_of(body: str | Column, charset: str = LATIN1) -> Column:
    """The body's normalized header names (blank cells dropped) joined with ','."""
    return F.array_join(F.array_remove(normalized_header(body, charset), ""), ",")
