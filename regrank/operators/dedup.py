"""Keep-the-latest deduplication.

Every reload of a period re-publishes its rows, so typed tables keep, per
business key, the row with the latest load time and break remaining ties on
the raw columns ("greatest value wins, NULL lowest").

The operator is a top-1 window: ``row_number() = 1`` over the key, ordered
by the ordering values and then by every other column.  Spark plans the
filter as a per-task group limit *before* the shuffle (``WindowGroupLimit``)
and again after it, so a key repeated millions of times ships one row per
map task -- the same map-side reduction an aggregate would give, with a
cheaper sort than comparing wide structs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str | Column],
                   order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row whose ``order`` values are greatest.

    ``keys`` and ``order`` are column names or expressions over ``df``.
    Order values are compared left to right, NULL lowest; rows that tie on
    every order value are resolved on the remaining columns (greatest
    first), so the survivor does not depend on input partitioning.  NULL key
    parts are equal to each other.  The output has exactly the columns of
    ``df``.
    """
    used = {o for o in order if isinstance(o, str)}
    rest = [f.name for f in df.schema.fields
            if f.name not in used and not isinstance(f.dataType, (T.MapType, T.VariantType))]
    sort = [_as_col(o).desc_nulls_last() for o in order] + [F.col(f"`{c}`").desc_nulls_last() for c in rest]
    w = Window.partitionBy(*[_as_col(k) for k in keys]).orderBy(*sort)
    return df.withColumn("__latest", F.row_number().over(w)).where(F.col("__latest") == 1).drop("__latest")


def raw_tiebreak(df: DataFrame, exclude: Sequence[str] = ()) -> list[str | Column]:
    """The columns of ``df`` in table order, minus ``exclude``, compared as text.

    Text columns are returned by name (compared as they are); other columns
    as their text cast.
    """
    skip = set(exclude)
    out: list[str | Column] = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        if f.dataType.simpleString() == "string":
            out.append(f.name)
        else:
            out.append(F.col(f"`{f.name}`").cast("string"))
    return out


def _packed(c: Column) -> Column:
    """Text that sorts like ``c`` (NULL lowest) and ends in a character it doesn't hold."""
    text = F.replace(F.replace(c.cast("string"), F.lit("\1"), F.lit("\1\2")), F.lit("\0"), F.lit("\1\1"))
    return F.concat(F.coalesce(F.concat(F.lit("\2"), text), F.lit("\1")), F.lit("\0"))


def _unpacked(part: Column) -> Column:
    text = F.replace(F.replace(F.substr(part, F.lit(2)), F.lit("\1\1"), F.lit("\0")), F.lit("\1\2"), F.lit("\1"))
    return F.when(part != "\1", text)


def latest_packed(df: DataFrame, keys: Sequence[str | Column], latest: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by column ``latest``, then by the columns ``order``, then by the others, as text.

    For wide rows of text.  The columns that aren't keys travel as one text
    with the same order, so that sorting and shuffling take less room.
    """
    plain = [k for k in keys if isinstance(k, str)]
    rest = [*order, *[c for c in df.columns if c not in (*plain, latest, *order)]]
    rows = df.select(*[F.col(f"`{k}`") for k in plain],
                     *[k.alias(f"__key{i}") for i, k in enumerate(keys) if not isinstance(k, str)],
                     F.col(f"`{latest}`"), F.concat(*[_packed(F.col(f"`{c}`")) for c in rest]).alias("__rest"))
    window = (Window.partitionBy(*[c for c in rows.columns if c not in (latest, "__rest")])
              .orderBy(F.col(f"`{latest}`").desc_nulls_last(), F.col("__rest").desc()))
    best = rows.withColumn("__latest", F.row_number().over(window)).where("__latest = 1")
    parts = F.split("__rest", "\0")
    return best.select(*[F.col(f"`{f.name}`") if f.name in (*plain, latest) else
                         _unpacked(parts[rest.index(f.name)]).cast(f.dataType).alias(f.name) for f in df.schema.fields])
