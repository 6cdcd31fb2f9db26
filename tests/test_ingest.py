"""Parsing of delimited bodies and landed files, checked against Python's csv module."""

from __future__ import annotations

import csv
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regrank.functions.text import normalize_name
from regrank.operators.dedup import latest_per_key
from regrank.sources import files as landed
from regrank.sources.delimited import explode_delimited, normalized_name
from regrank.sources.tables import read_table


def test_native_name_normalization_matches_unicode_rules(spark):
    # every Latin-1 character plus made-up header names
    names = [chr(c) for c in range(0x20, 0x100)] + [
        "Instituição financeira", "Quantidade de reclamações reguladas - outras", "Índice", "CNPJ IF",
        "  _data_carga_ ", "NotaFinal", "Clientes – CCS", "1º ½ ¾ ¼", "Aplicação", "Æther ßeta"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.n: r.m for r in df.select("n", normalized_name(F.col("n")).alias("m")).collect()}
    assert got == {n: normalize_name(n) for n in names}


def _body(text: str) -> bytes:
    return text.encode("latin-1")


def test_bodies_are_aligned_by_name(spark):
    # made-up bodies: quoted and reordered headers, a blank header cell, a header-only and an empty body
    bodies = [
        (1, _body('Ano;"Instituição financeira";Índice\r\n2020;" BANCO A ";1.234,56\r\n2020;B;\r\n')),
        (2, _body("Índice;Ano;;Instituição financeira;Extra\n7,5;2021;x;C;zz\n\n2021;;;D\n")),
        (3, _body("Ano;Índice\n")),
        (4, b""),
        (5, _body('Ano;Instituição financeira\n2022;"say ""hi"";ok"\n2022;NA\n')),
    ]
    df = spark.createDataFrame(bodies, "id int, body binary")
    out = explode_delimited(df, "body", ["ano", "instituicao_financeira", "indice", "missing"], keep=["id"])
    got = Counter(tuple(r) for r in out.collect())
    assert got == Counter([
        (1, "2020", " BANCO A ", "1.234,56", None),
        (1, "2020", "B", "", None),
        (2, "2021", "C", "7,5", None),
        (2, "", "D", "2021", None),
        (5, "2022", 'say "hi";ok', None, None),
        (5, "2022", "NA", None, None),
    ])


def _py_rows(content: bytes, columns):
    text = content.decode("latin-1")
    lines = re.split(r"\r?\n", text)
    header = [normalize_name(landed_cell(c)) for c in lines[0].split(";")]
    out = []
    for rec in csv.reader([ln for ln in lines[1:] if ln], delimiter=";", quotechar='"'):
        row = []
        for c in columns:
            if c in header:
                i = header.index(c)
                row.append(rec[i] if i < len(rec) else None)
            else:
                row.append(None)
        out.append(tuple(row))
    return out


def landed_cell(c: str) -> str:
    c = c.strip(" ")
    if len(c) >= 2 and c[0] == '"' and c[-1] == '"':
        c = c[1:-1]
    return c.strip(" ")


def _py_kind(content: bytes) -> str:
    if not content:
        return landed.ERROR
    first = re.split(r"\r?\n", content.decode("latin-1"))[0]
    h = {landed_cell(c) for c in first.split(";")} - {""}
    if {"Aplicação", "Irregularidade"} <= h and not h & {"Instituição financeira", "Administradora de consórcio"}:
        return landed.CATALOG
    if {"Irregularidade", "Instituição financeira"} <= h:
        return landed.BANK_IRREGULARITIES
    if {"Irregularidade", "Administradora de consórcio"} <= h:
        return landed.CONSORTIUM_IRREGULARITIES
    if "Conglomerado" in h:
        return landed.CONGLOMERATE
    if {"Semestre", "Administradora de consórcio"} <= h:
        return landed.CONSORTIUM_COMPLAINTS
    if {"Trimestre", "Instituição financeira"} <= h and "Irregularidade" not in h:
        return landed.BANK_COMPLAINTS
    return landed.UNKNOWN


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_classification_and_rows_match_python_parser(spark, request, folder):
    root = request.getfixturevalue(folder)
    listing = read_table(spark, root, "landed_files")
    local = [(r.path, bytes(r.content)) for r in listing.select("path", "content").collect()
             if r.path.endswith(".csv")]
    got = {r.path: (r.tipo_detectado, r.linhas) for r in landed.classify(listing).collect()}
    want = {p: (_py_kind(c), 0 if not c else len(_py_rows(c, ["ano"]))) for p, c in local}
    assert got == want
    for kind, cols in [(landed.BANK_IRREGULARITIES, landed.BANK_IRREGULARITY_COLUMNS),
                       (landed.CONSORTIUM_IRREGULARITIES, landed.CONSORTIUM_IRREGULARITY_COLUMNS),
                       (landed.CONGLOMERATE, landed.CONGLOMERATE_COLUMNS),
                       (landed.CATALOG, landed.CATALOG_COLUMNS),
                       (landed.BANK_COMPLAINTS, landed.BANK_COMPLAINT_FILE_COLUMNS)]:
        rows = landed.load_rows(listing, kind, cols)
        spark_rows = Counter(tuple(r) for r in rows.collect())
        py_rows = Counter()
        for p, c in local:
            if _py_kind(c) == kind:
                name = p.split("/")[-1]
                py_rows.update((name,) + t for t in _py_rows(c, cols))
        assert spark_rows == py_rows, kind


def test_file_load_keeps_greatest_row_per_raw_key(spark, odd):
    listing = read_table(spark, odd, "landed_files")
    loaded = landed.bank_irregularity_load(listing, "2026-01-01T00:00:00.000000")
    rows = landed.load_rows(listing, landed.BANK_IRREGULARITIES, landed.BANK_IRREGULARITY_COLUMNS).collect()
    best = {}
    for r in rows:
        d = r.asDict()
        key = (d["ano"], int(re.search(r"\d+", d["trimestre"]).group()) if d["trimestre"] else None,
               d["instituicao_financeira"], d["irregularidade"])
        rank = tuple((0, "") if d[c] is None else (1, d[c]) for c in ["_arquivo_origem"] + list(
            landed.BANK_IRREGULARITY_COLUMNS))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, d)
    got = Counter(tuple(r[c] for c in landed.BANK_IRREGULARITY_COLUMNS) for r in loaded.collect())
    assert got == Counter(tuple(d[c] for c in landed.BANK_IRREGULARITY_COLUMNS) for _, d in best.values())


def test_latest_per_key_prefers_later_load_then_greatest_text(spark):
    # made-up rows: two loads of key A, a tie inside one load, and a NULL key
    rows = [("A", "2026-01-01", "1"), ("A", "2026-02-01", "0"), ("B", "2026-01-01", None),
            ("B", "2026-01-01", "x"), (None, "2026-01-01", "n1"), (None, "2026-01-01", "n2")]
    df = spark.createDataFrame(rows, "k string, ts string, v string")
    out = latest_per_key(df, ["k"], [F.col("ts"), F.col("v")])
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [("A", "2026-02-01", "0"), ("B", "2026-01-01", "x"), (None, "2026-01-01", "n2")], key=repr)


def test_read_folder_logs_every_listed_file(spark, tmp_path):
    # made-up download folder: a name with '+' and spaces, a zero-byte file, a hidden file and a PDF
    (tmp_path / "2021").mkdir()
    (tmp_path / "2022").mkdir()
    (tmp_path / "2021" / "a+b c.csv").write_bytes(
        "Ano;Trimestre;Instituição financeira\r\n2021;1º;X\r\n2021;2º;Y\r\n".encode("latin-1"))
    (tmp_path / "2021" / "vazio.csv").write_bytes(b"")
    (tmp_path / "2022" / "_oculto.csv").write_bytes(b"Ano\r\n1\r\n")
    (tmp_path / "2022" / "nota.pdf").write_bytes(b"%PDF-1.7")
    listing = landed.read_folder(spark, str(tmp_path))
    prefix = listing.where(F.col("file_name") == "a+b c.csv").first().path[: -len("2021/a+b c.csv")]
    manifest = spark.createDataFrame([(prefix + p,) for p in ["2021/a+b c.csv", "2021/vazio.csv", "2022/_oculto.csv",
                                                             "2022/nota.pdf"]], "path string")
    full = landed.read_folder(spark, str(tmp_path), manifest)
    got = {r.file_name: (r.ano_pasta, r.tipo_detectado, r.linhas) for r in landed.classify(full).collect()}
    assert got == {"a+b c.csv": ("2021", landed.BANK_COMPLAINTS, 2), "vazio.csv": ("2021", landed.ERROR, 0),
                   "_oculto.csv": ("2022", landed.ERROR, 0)}
    assert {r.file_name for r in landed.pdf_inventory_of(full).collect()} == {"nota.pdf"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_header_names_and_layouts_match_python(spark, request, folder):
    from regrank.sources import api
    root = request.getfixturevalue(folder)
    listing = read_table(spark, root, "landed_files")
    files_by_name = {}
    for r in listing.select("path", "content").collect():
        if not r.path.endswith(".csv") or not r.content:
            continue
        first = re.split(r"\r?\n", bytes(r.content).decode("latin-1"))[0]
        for cell in {landed_cell(c) for c in first.split(";")} - {""}:
            files_by_name.setdefault(cell, set()).add(r.path)
    norm = {n: normalize_name(n) for n in files_by_name}
    want = {n: (norm[n], sum(1 for m in norm if norm[m] == norm[n]) > 1, len(p)) for n, p in files_by_name.items()}
    got = {r.nome_original: (r.nome_normalizado, r.colisao, r.arquivos) for r in landed.header_names(listing).collect()}
    assert got == want

    responses = read_table(spark, root, "api_responses")
    layouts = Counter()
    years = {}
    for r in responses.collect():
        if r.feed in api.CSV_FEEDS and r.status == 200 and r.body:
            first = re.split(r"\r?\n", bytes(r.body).decode("latin-1"))[0]
            names = [normalize_name(landed_cell(c)) for c in first.split(";")]
            layout = ",".join(n for n in names if n)
            layouts[(r.feed, layout)] += 1
            years.setdefault((r.feed, layout), []).append(r.ano)
    got = {(r.feed, r.layout): (r.respostas, r.ano_min, r.ano_max) for r in api.header_layouts(responses).collect()}
    def span(values):
        present = [v for v in values if v is not None]
        return (min(present), max(present)) if present else (None, None)
    assert got == {k: (n, *span(years[k])) for k, n in layouts.items()}


def _json_text(v):
    import json
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_json_feeds_and_summary_match_python(spark, request, folder):
    import json
    from regrank.sources import api
    root = request.getfixturevalue(folder)
    responses = read_table(spark, root, "api_responses")
    log = responses.collect()

    want_rows = Counter()
    for r in log:
        if r.feed == api.OMBUDSMAN_FEED and r.status == 200 and r.body is not None:
            try:
                doc = json.loads(bytes(r.body).decode("utf-8"))
            except ValueError:
                continue
            for e in (doc.get("value") or []) if isinstance(doc, dict) else []:
                if e is None:
                    continue
                vals = tuple(_json_text(e.get(k)) for k in api.OMBUDSMAN_FIELDS)
                want_rows[(int(vals[0]) if vals[0] is not None else None,
                           int(vals[1]) if vals[1] is not None else None) + vals[2:]] += 1
    got_rows = Counter(tuple(r)[:-1] for r in api.ombudsman_rows(responses).collect())
    assert got_rows == want_rows

    want_periods = set()
    for r in log:
        if r.feed == api.OMBUDSMAN_PERIODS_FEED and r.status == 200 and r.body is not None:
            for e in json.loads(bytes(r.body).decode("utf-8")).get("value") or []:
                if e and all(e.get(k) is not None for k in ("Ano", "Periodo", "TipoPeriodo")):
                    want_periods.add((int(e["Ano"]), int(e["Periodo"]), e["TipoPeriodo"]))
    assert {tuple(r) for r in api.ombudsman_periods(responses).collect()} == want_periods

    want_cat = set()
    for r in log:
        if r.feed == api.CATALOG_FEED and r.status == 200 and r.body is not None:
            for a in json.loads(bytes(r.body).decode("utf-8")).get("anos") or []:
                for p in a.get("periodicidades") or []:
                    for q in p.get("periodos") or []:
                        if any(t.get("tipo") == "Consorcios" for t in q.get("tipos") or []):
                            want_cat.add((_json_text(a.get("ano")), _json_text(p.get("periodicidade")),
                                          _json_text(q.get("periodo"))))
    assert {tuple(r) for r in api.consortium_periods(responses).collect()} == want_cat

    per_period = {}
    for r in log:
        if r.feed not in api.DATA_FEEDS:
            continue
        n = 0
        if r.status == 200 and r.body is not None:
            if r.feed == api.OMBUDSMAN_FEED:
                try:
                    n = len(json.loads(bytes(r.body).decode("utf-8")).get("value") or [])
                except ValueError:
                    n = 0
            else:
                lines = re.split(r"\r?\n", bytes(r.body).decode("latin-1"))[1:]
                n = sum(1 for ln in lines if ln)
        key = (r.feed, r.ano, r.periodo, r.tipo_periodo)
        has, total = per_period.get(key, (False, 0))
        per_period[key] = (has or n > 0, total + n)
    want = {}
    for (feed, *_), (has, total) in per_period.items():
        w, wo, t = want.get(feed, (0, 0, 0))
        want[feed] = (w + has, wo + (not has), t + total)
    got = {r.feed: (r.periodos_com_dados, r.periodos_sem_dados, r.total_registros)
           for r in api.extraction_summary_of(responses).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refetch_manifest_matches_python(spark, request, folder):
    from regrank.sources import api
    root = request.getfixturevalue(folder)
    responses = read_table(spark, root, "api_responses")
    log = responses.collect()
    expected = {("reclamacoes_bancos", y, p, "T") for y in range(2017, 2027) for p in range(1, 5)}
    expected |= {("ouvidorias",) + tuple(r) for r in api.ombudsman_periods(responses).collect()}
    for r in api.consortium_periods(responses).collect():
        if r.periodicidade.lower().startswith("sem"):
            expected.add(("consorcios", int(r.ano), int(r.periodo), "S"))
    reqs = {}
    for r in log:
        if r.feed in api.DATA_FEEDS:
            reqs.setdefault((r.feed, r.ano, r.periodo, r.tipo_periodo), []).append(r)
    want = {}
    for key in expected:
        rs = reqs.get(key, [])
        if any(r.status in (200, 204) for r in rs):
            continue
        last = max(rs, key=lambda r: (r.requested_at, r.request_id)) if rs else None
        want[key] = (len(rs), last.status if last else None)
    got = {(r.feed, r.ano, r.periodo, r.tipo_periodo): (r.attempts, r.last_status)
           for r in api.refetch_manifest_of(responses).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_file_api_overlap_matches_python(spark, request, folder):
    from regrank.plans import raw as raw_plans
    root = request.getfixturevalue(folder)
    listing = read_table(spark, root, "landed_files")
    local = [(p, bytes(c)) for p, c in listing.select("path", "content").collect() if p.endswith(".csv")]

    def digits(v):
        m = re.search(r"\d+", v) if v is not None else None
        return int(m.group()) if m else None

    def file_keys(kind, cols, name_col, period_col):
        keys = []
        for _, c in local:
            if _py_kind(c) == kind:
                for row in _py_rows(c, cols):
                    d = dict(zip(cols, row))
                    ano = int(d["ano"]) if d["ano"] not in (None, "") else None
                    keys.append((ano, digits(d[period_col]), d[name_col]))
        return keys

    bank = file_keys(landed.BANK_COMPLAINTS, landed.BANK_COMPLAINT_FILE_COLUMNS, "instituicao_financeira", "trimestre")
    existing = {tuple(r) for r in read_table(spark, root, "bank_complaint_extracts")
                .select("ano_extracao", "periodo_extracao", "instituicao_financeira").collect()}
    hits = sum(1 for k in bank if k in existing)
    got = raw_plans.bank_file_api_overlap(spark, root).first()
    assert (got.total, got.redundantes, got.complementares) == (len(bank), hits, len(bank) - hits)
    novos = Counter((k[0], k[1]) for k in bank if k not in existing)
    assert {(r.ano, r.trimestre): r.novos for r in raw_plans.new_keys_by_period(spark, root).collect()} == dict(novos)

    cons = file_keys(landed.CONSORTIUM_COMPLAINTS, landed.CONSORTIUM_COMPLAINT_FILE_COLUMNS,
                     "administradora_de_consorcio", "semestre")
    existing = {tuple(r) for r in read_table(spark, root, "consortium_complaint_extracts")
                .select("_ano_extracao", "_periodo_extracao", "administradora_de_consorcio").collect()}
    hits = sum(1 for k in cons if k in existing)
    got = raw_plans.consortium_file_api_overlap(spark, root).first()
    assert (got.total, got.redundantes, got.complementares) == (len(cons), hits, len(cons) - hits)


def test_real_folder_gives_the_same_loads_as_the_listing_table(spark, odd, tmp_path):
    listing = read_table(spark, odd, "landed_files")
    rows = listing.select("path", "content").collect()
    for r in rows:
        target = tmp_path / r.path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(bytes(r.content))
    found = landed.read_folder(spark, str(tmp_path))
    prefix = found.first().path.split("downloads/")[0]
    manifest = spark.createDataFrame([(prefix + r.path,) for r in rows], "path string")
    folder = landed.read_folder(spark, str(tmp_path), manifest) \
        .withColumn("path", F.regexp_replace("path", "^" + re.escape(prefix), ""))
    assert Counter(map(tuple, landed.classify(folder).collect())) == Counter(map(tuple, landed.classify(listing).collect()))
    a = landed.bank_irregularity_load(folder, "t").collect()
    b = landed.bank_irregularity_load(listing, "t").collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
