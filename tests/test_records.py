"""Records with line breaks inside quotes, against a reader that goes character by character and the csv module."""

from __future__ import annotations

import csv
import io
import random

import pytest

from regrank.plans import raw
from regrank.sources import records
from regrank.sources.tables import read_table


def _records(text):
    """(fields, open quote) of each record, by a state machine."""
    out, fields, value, state, quoted, i = [], [], "", "start", False, 0
    while i < len(text):
        c = text[i]
        if state == "quoted":
            if c == '"' and text[i + 1:i + 2] == '"':
                value, i = value + '"', i + 1
            elif c == '"':
                state = "text"
            else:
                value += c
        elif state == "start" and c == '"':
            state, quoted = "quoted", True
        elif c == ";":
            fields, value, state = fields + [value], "", "start"
        elif c in "\r\n":
            if quoted or fields or value.strip(" "):
                out.append((fields + [value], False))
            fields, value, state, quoted = [], "", "start", False
        else:
            value, state = value + c, "text"
        i += 1
    if quoted or fields or value.strip(" "):
        out.append((fields + [value], state == "quoted"))
    return out


def _expected(content):
    found = _records(content.decode("latin-1"))
    width = len(found[0][0]) if found else 0
    out = []
    for n, (fields, unclosed) in enumerate(found[1:], 1):
        state = "aspas" if unclosed else "campos" if len(fields) > width else "ok"
        out.append((n, fields + [None] * (width - len(fields)) * (state == "ok"), state))
    return out


def _check(df, contents):
    got = {}
    for r in df.collect():
        got.setdefault(r.path, []).append((r.registro, r.campos, r.situacao))
    assert {p: sorted(rows, key=lambda r: r[0]) for p, rows in got.items()} == {
        p: e for p, c in contents.items() if (e := _expected(c))}


@pytest.mark.parametrize("size", [records.PIECE, 40, 7])
def test_records_equal_reading_by_character(spark, size):
    rnd = random.Random(10)
    contents = {"empty": b"", "blank": b"\r\n  \n", "header": b"a;b", "cr": b"a;b\r1;2\r\r\"x\ry\";3", "short": b"a;b;c\n1\n;\n1;2;3;4\n\"\"\n",
                "odd": 'a;b\n"x ""y""\r\nz"tail"t;2\n u "v";3\n"never closed;\n1;2\n\n'.encode("latin-1"), "é": "é;\x85\n\x0b;\x1c1\n".encode("latin-1")}
    for n in range(60):
        contents[f"r{n}"] = "".join(rnd.choices(['"', '""', ";", "\n", "\r\n", "\r", " ", "a", "é", '";"', '"\n"'], k=rnd.randint(1, 120))).encode("latin-1")
    df = spark.createDataFrame([(p, bytearray(c)) for p, c in contents.items()], "path string, content binary")
    _check(records.read_records(df, size), contents)


def test_a_large_file_is_shared_by_tasks_and_equals_the_csv_module(spark):
    lines = [f'{i};"line {i}\r\nnext ""{i}""";x' for i in range(3000)]
    text = "\r\n".join(["a;b;c", *lines])
    df = spark.createDataFrame([("big", bytearray(text.encode()))], "path string, content binary")
    got = sorted(records.read_records(df, 2000).collect(), key=lambda r: r.registro)
    assert [r.campos for r in got] == list(csv.reader(io.StringIO(text, newline=""), delimiter=";"))[1:]
    spread = records._pieces(df, 2000).repartition(8, "path", "piece")
    assert sum(n > 0 for n in spread.rdd.glom().map(len).collect()) > 4


def test_sample_files(spark, odd):
    listing = read_table(spark, odd, "landed_files").where("path LIKE '%.csv'")
    _check(raw.csv_record_load(spark, odd), {r.path: bytes(r.content) for r in listing.collect()})
