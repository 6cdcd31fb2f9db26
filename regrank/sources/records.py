"""Semicolon-separated files record by record, with line breaks inside quotes.

A line break inside a quoted field doesn't end a record, so where a record ends
can depend on everything before it.  A large file is still read by many tasks:

1. it is cut behind line breaks into pieces, which are dealt to the tasks;
2. each piece tells whether a quote is open at its end, once for the case that
   none is open at its start and once for the other;
3. chaining these answers from piece to piece shows how each really starts;
4. every piece is parsed, and a record that runs over a border is joined again.

Files of a single piece need only the last step and stay where they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regrank.session import ensure_checkpoint_dir

PIECE = 4 << 20

SOUND, UNCLOSED, TOO_LONG = "ok", "aspas", "campos"

# A quoted field up to its closing quote with what follows it, or a bare one, and what ends it.
FIELD = re.compile(r'"([^"]*+(?:""[^"]*+)*+)(?:"([^;\r\n]*+)(;|\r\n?|\n|\Z)|\Z)|([^;\r\n]*+)(;|\r\n?|\n|\Z)')


def parse(text: str, inside: bool = False) -> Iterator[tuple[list[str], bool, bool]]:
    """(fields, whether the record began before ``text``, whether it ends in an open quote) of each record.

    ``inside`` tells that ``text`` starts within a quoted field.
    """
    if inside:
        text = '"' + text
    at, fields, continued = 0, [], inside
    while at < len(text) or fields:
        m = FIELD.match(text, at)
        quoted, behind, end, bare, bare_end = m.groups()
        at = m.end()
        if quoted is None:
            fields.append(bare)
            end = bare_end
        else:
            fields.append(quoted.replace('""', '"') + (behind or ""))
        if end == ";":
            continue
        if quoted is not None or len(fields) > 1 or bare.strip(" "):
            yield fields, continued, end is None
        fields, continued = [], False


def _pieces(files: DataFrame, size: int) -> DataFrame:
    """(path, piece, content): small files as they are, larger ones cut behind line breaks and spread."""
    def cut(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                data, start, n = content.as_py(), 0, 0
                while start < len(data):
                    end = data.find(b"\n", start + size) + 1 or data.find(b"\r", start + size) + 1 or len(data)
                    yield pa.RecordBatch.from_pydict({"path": [path], "piece": [n], "content": [data[start:end]]})
                    start, n = end, n + 1

    small = F.octet_length("content") <= size
    whole = files.where(small).select("path", F.lit(0).cast("long").alias("piece"), "content")
    large = files.where(~small).select("path", "content").mapInArrow(cut, "path string, piece long, content binary")
    return whole.unionByName(large.repartition("path", "piece"))


def _open_at_start(pieces: DataFrame) -> DataFrame:
    """(path, piece, inside): whether a quote is open where the piece of a large file starts."""
    def run(batches):
        for batch in batches:
            for path, piece, content in zip(*(batch.column(c).to_pylist() for c in ("path", "piece", "content"))):
                ends = []
                for inside in (False, True):
                    last = inside and not content
                    for _, _, last in parse(content.decode("latin-1"), inside):
                        pass
                    ends.append(last)
                yield pa.RecordBatch.from_pydict({"path": [path], "piece": [piece], "closed": ends[:1], "open": ends[1:]})

    ends = pieces.mapInArrow(run, "path string, piece long, closed boolean, open boolean")
    # one small entry per piece; the state at the start of piece n follows from those of pieces 0 to n - 1
    in_order = F.array_sort(F.collect_list(F.struct("piece", "closed", "open")))
    states = F.aggregate(in_order, F.array(F.lit(False)), lambda seen, p: F.concat(
        seen, F.array(F.when(F.element_at(seen, -1), p["open"]).otherwise(p["closed"]))))
    return (ends.groupBy("path").agg(states.alias("states")).select("path", F.posexplode("states").alias("piece", "inside"))
            .withColumn("piece", F.col("piece").cast("long")))


def _parsed(pieces: DataFrame) -> DataFrame:
    """(path, piece, place, fields, continued, unclosed) of every record or part of one."""
    kinds = {"path": pa.string(), "piece": pa.int64(), "place": pa.int64(), "fields": pa.list_(pa.string()),
             "continued": pa.bool_(), "unclosed": pa.bool_()}

    def run(batches):
        for batch in batches:
            for path, piece, content, inside in zip(*(batch.column(c).to_pylist() for c in ("path", "piece", "content", "inside"))):
                rows = [(path, piece, n, *r) for n, r in enumerate(parse(content.decode("latin-1"), inside))]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds.values())],
                                                 list(kinds))
    return pieces.mapInArrow(run, "path string, piece long, place long, fields array<string>, continued boolean, unclosed boolean")


def _joined(parts: DataFrame) -> DataFrame:
    """Records cut by a piece's border as one row, at the place of their first part."""
    in_file = Window.partitionBy("path").orderBy("piece", "place")
    numbered = parts.withColumn("record", F.sum(F.when(F.col("continued"), 0).otherwise(1)).over(in_file))
    part = F.struct("piece", "place", "fields", "unclosed")

    def add(fields: Column, p: Column) -> Column:
        head = F.slice(fields, 1, F.greatest(F.size(fields) - 1, F.lit(0)))
        middle = F.concat(F.coalesce(F.try_element_at(fields, F.lit(-1)), F.lit("")), p["fields"][0])
        return F.concat(head, F.array(middle), F.slice(p["fields"], 2, F.size(p["fields"])))

    ordered = numbered.groupBy("path", "record").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return ordered.select(
        "path", F.col("parts")[0]["piece"].alias("piece"), F.col("parts")[0]["place"].alias("place"),
        F.aggregate("parts", F.array().cast("array<string>"), add).alias("fields"),
        F.lit(False).alias("continued"), F.element_at("parts", -1)["unclosed"].alias("unclosed"))


def read_records(files: DataFrame, size: int = PIECE) -> DataFrame:
    """(path, registro, campos, situacao) for every record behind the header of ``files`` (path, content).

    ``situacao`` is 'aspas' if a quote never closes, 'campos' if the record has
    more fields than the header, else 'ok'; then missing last fields are NULL.
    Lines of nothing but spaces are no records.
    """
    ensure_checkpoint_dir(files.sparkSession)
    pieces = _pieces(files, size)
    large = _pieces(files.where(F.octet_length("content") > size), size)
    started = pieces.join(_open_at_start(large), ["path", "piece"], "left").withColumn("inside", F.coalesce("inside", F.lit(False)))
    parsed = _parsed(started).checkpoint()
    cut = F.col("continued") | F.col("unclosed")
    records = parsed.where(~cut).unionByName(_joined(parsed.where(cut)))

    # a record's number is its place among those of its piece, behind the records that start in earlier pieces
    counts = parsed.groupBy("path", "piece").agg(F.count_if(~F.col("continued")).alias("n"), F.max(F.when(
        F.col("continued"), 1).otherwise(0)).alias("shift"))
    before = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("path", "piece", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("shift")).alias("start"))
    numbered = records.join(starts, ["path", "piece"]).withColumn("registro", F.col("start") + F.col("place"))
    width = numbered.where("registro = 0").select("path", F.size("fields").alias("width"))
    state = (F.when(F.col("unclosed"), UNCLOSED).when(F.size("fields") > F.col("width"), TOO_LONG).otherwise(SOUND))
    missing = F.array_repeat(F.lit(None).cast("string"), F.when(state == SOUND, F.col("width") - F.size("fields")).otherwise(0))
    return numbered.where("registro > 0").join(width, "path").select(
        "path", "registro", F.concat("fields", missing).alias("campos"), state.alias("situacao"))
