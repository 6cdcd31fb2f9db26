"""Column matching, span counts, level shifts, summaries and suspicious names against plain Python."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from regrank.functions.text import spoken_words
from regrank.plans import entities, gold, layout_matches, level_shifts, name_suspects, raw_check, silver, spans, summaries
from regrank.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_column_matches(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {tuple(r)[:3]: (r.distancia, r.proposta) for r in layout_matches.layout_column_matches(spark, root).collect()}
    want = {}
    for table in layout_matches.TABLES:
        rows = read_table(spark, root, table).toPandas()
        names = [c for c in rows if c.startswith("quantidade_")]
        years = [int(a) if a is not None and a.strip().isdigit() else None for a in rows["ano"]]
        values = {c: [None if v is None or v.strip().lower() in ("", "na", "n/a", "null") else int(v) for v in rows[c]] for c in names}
        filled = {c: {y for y, v in zip(years, values[c]) if v is not None and y is not None} for c in names}
        first, last = min(y for y in years if y is not None), max(y for y in years if y is not None)
        dropped = [c for c in names if filled[c] and last not in filled[c]]
        added = [c for c in names if last in filled[c] and first not in filled[c]]
        gap = {}
        for a, b in itertools.product(dropped, added):
            x, y = (np.sort([v for v in values[c] if v is not None]) for c in (a, b))
            at = np.concatenate([x, y])
            gap[a, b] = np.abs(np.searchsorted(x, at, "right") / len(x) - np.searchsorted(y, at, "right") / len(y)).max()
        for a, b in gap:
            mutual = b == min(added, key=lambda c: (gap[a, c], c)) and a == min(dropped, key=lambda c: (gap[c, b], c))
            want[table, a, b] = (pytest.approx(gap[a, b]), mutual)
    assert got == want and any(r[1] for r in want.values())


def test_span_counts(spark, odd):
    rows = silver.silver_bank_irregularities(spark, odd).select("ano", "trimestre", "instituicao_financeira", "irregularidade", "qtd_procedentes").collect()
    quarters = sorted({(r[0], r[1]) for r in rows if None not in r[:2]})
    want = set()
    for a, b in itertools.combinations_with_replacement(quarters, 2):
        held = [r for r in rows if None not in r[:2] and a <= (r[0], r[1]) <= b]
        sums = [r[4] for r in held if r[4] is not None]
        want.add((*a, *b, len({r[2] for r in held} - {None}), len({r[3] for r in held} - {None}),
                  len({(r[2], r[3]) for r in held if None not in r[2:4]}), sum(sums) if sums else None))
    got = [tuple(r) for r in spans.irregularity_span_counts(spark, odd).collect()]
    assert set(got) == want and len(got) == len(want)


def test_spans_take_later_quarters_only_and_repeat_safely(spark, tmp_path):
    def load(*rows):
        return spark.createDataFrame(rows, "ano int, trimestre int, instituicao_financeira string, irregularidade string, qtd_procedentes long")

    folder = str(tmp_path)
    assert spans.span_counts(spark, folder).count() == 0
    spans.add_quarters(load((2024, 1, "A", "x", 1), (2024, 2, None, "x", None), (None, 1, "B", "y", 9)), folder)
    spans.add_quarters(load(), folder)
    spans.add_quarters(load((2024, 4, "A", "y", 2)), folder)
    with pytest.raises(ValueError, match="not later"):
        spans.add_quarters(load((2024, 3, "A", "y", 2)), folder)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in spans.span_counts(spark, folder).collect()}
    assert got == {(2024, 1, 2024, 1): (1, 1, 1, 1), (2024, 1, 2024, 2): (1, 1, 1, 1), (2024, 1, 2024, 4): (1, 2, 2, 3),
                   (2024, 2, 2024, 2): (0, 1, 0, None), (2024, 2, 2024, 4): (1, 2, 1, 2), (2024, 4, 2024, 4): (1, 1, 1, 2)}


def _cheapest(x):
    """Every division in turn."""
    n = len(x)
    penalty = np.mean(np.diff(x) ** 2) * math.log(n) if n > 1 else 0
    best = (math.inf, ())
    for k in range(n // 4):
        for cuts in itertools.combinations(range(4, n - 3), k):
            edges = [0, *cuts, n]
            if min(b - a for a, b in zip(edges, edges[1:])) >= 4:
                cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * k
                if cost < best[0] - 1e-9:
                    best = (cost, cuts)
    return best[1]


def test_cheapest_division():
    rnd = np.random.default_rng(11)
    for n in [*range(1, 19), 18, 18, 18]:
        for _ in range(6):
            x = np.repeat(rnd.normal(0, 3, n // 4 + 1), 4)[:n] + rnd.normal(0, rnd.choice([0.0, 0.3, 2]), n)
            assert level_shifts.best_cuts(x) == _cheapest(x)
    assert level_shifts.best_cuts(np.ones(40)) == ()


def test_level_shifts_find_a_planted_break(spark, odd):
    rows = [(f"A{' (conglomerado)' if q % 2 else ''}", 2020 + q // 4, q % 4 + 1, 100 + q % 3 if q < 9 else 900 + q % 3, 1_000_000) for q in range(20)]
    rows += [("A", 2030, 1, 5, 0), (None, 2020, 1, 5, 9), ("B", 2020, 1, 5, 9), ("A", 2020, None, 5, 9)]
    df = spark.createDataFrame(rows, "instituicao_financeira string, ano int, trimestre int, qtd_reclamacoes long, qtd_total_clientes_ccs_scr long")
    (r,) = level_shifts.level_shifts(df).collect()
    assert tuple(r)[:3] == ("A", 2022, 2) and tuple(r)[5:] == (9, 11)
    assert r.taxa_antes == pytest.approx(101) and r.taxa_depois == pytest.approx(np.mean([900 + q % 3 for q in range(9, 20)]))
    measures = gold.complaint_measures(silver.silver_bank_complaints(spark, odd))
    assert level_shifts.level_shifts(measures).where("trimestres_antes < 4 OR trimestres_depois < 4").count() == 0


def test_summaries(spark):
    body = ("Título. Fora\nO índice mede reclamações. O indice usa reclamações e clientes! Nada igual aqui?\r\nAlteração em 01/01/2024: x.\n"
            "Arquivo a.csv: y\nO índice mede reclamações.\nClientes vêm do cadastro v1.2 oficial")
    docs = spark.createDataFrame([(1, "a", body), (2, "b", None), (3, "c", ""), (4, "d", "t\nSó uma."), (5, "e", "t\n?! ...\nA b. A b c.\n")],
                                 "doc_id long, file_name string, text string")
    got = {r.doc_id: (r.frases, r.resumo) for r in summaries.summarize(docs).collect()}
    assert got[1] == (4, "O índice mede reclamações. O indice usa reclamações e clientes! Clientes vêm do cadastro v1.2 oficial")
    assert got[2] == got[3] == (0, None) and got[4] == (1, "Só uma.") and got[5][0] == 4
    held = summaries.sentences(body)
    assert summaries.centrality(held).sum() == pytest.approx(1, abs=1e-6)
    # by hand: sentences that share nothing weigh the same
    assert summaries.centrality(["a", "b"]) == pytest.approx([0.5, 0.5])


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        before, row = row, [i]
        for j, d in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (c != d)))
    return row[-1]


def _suspects(clusters, taxed):
    forms = {n: " ".join(spoken_words(n.replace(" (conglomerado)", ""))) for n in clusters}
    found = defaultdict(list)
    for a, b in itertools.permutations(clusters, 2):
        if clusters[a] < clusters[b] and forms[a] and forms[b]:
            longer = max(len(forms[a]), len(forms[b]))
            if abs(len(forms[a]) - len(forms[b])) <= 2 and (d := _edits(forms[a], forms[b])) <= min(2, longer / 10):
                found[clusters[a], clusters[b]].append((d, a, b))
    having = {clusters[n] for n in taxed if n in clusters}
    return sorted((x, y, *min(p)[1:], min(p)[0], x in having and y in having) for (x, y), p in found.items())


def test_name_suspects(spark):
    rnd = random.Random(12)
    names = {"", " (conglomerado)", "--", "É", "ab", "Banco Éxito S.A."}
    for base in ("BANCO EXITO SA", "CREDITO REGIONAL DO NORTE", "COOPERATIVA UM", "FINANCEIRA MUITO LONGA DO BRASIL"):
        for _ in range(30):
            name = list(base)
            for _ in range(rnd.randint(0, 3)):
                at = rnd.randrange(len(name))
                name[at:at + 1] = rnd.choice([[], [rnd.choice("ABé ")], [name[at], rnd.choice("AB.")]])
            names.add("".join(name) + rnd.choice(["", " (conglomerado)"]))
    clusters = {n: rnd.choice([n, min(names)]) if rnd.random() < .1 else n for n in names}
    taxed = rnd.sample(sorted(names), 40)
    got = name_suspects.suspects(spark.createDataFrame(list(clusters.items()), "instituicao_financeira string, cluster_id string"),
                                 spark.createDataFrame([(n,) for n in taxed * 2], "instituicao_financeira string"))
    want = _suspects(clusters, taxed)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100


def test_keys_of_names_are_not_broadcast(spark):
    forms = spark.sql("SELECT DISTINCT forma FROM VALUES ('banco do exemplo sa'), ('banco do exemple sa') AS t(forma)")
    close = name_suspects.close_forms(forms)
    assert "BroadcastExchange" not in close._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in close.collect()] == [("banco do exemple sa", "banco do exemplo sa", 1)]


def test_name_suspects_of_the_sample_tables(spark, odd):
    clusters = {r[0]: r[1] for r in entities.institution_name_clusters(spark, odd).collect()}
    taxed = {r[0] for t in entities.NAME_SOURCES for r in read_table(spark, odd, t).where("trim(cnpj_if) != ''")
             .select(F.trim("instituicao_financeira")).distinct().collect()}
    assert sorted(map(tuple, name_suspects.institution_name_suspects(spark, odd).collect())) == _suspects(clusters, taxed)


def test_files_that_contradict_the_api(spark, odd):
    head = "Ano;Trimestre;Instituição financeira;Índice;Quantidade total de reclamações\n"
    bodies = {"a": head + "2023;1º; A ;1,50;7\n2023;1º; A ;1,50;7\n2023;2º;B;;9", "b": head + "2023;1º;A;1,50;8\n2023;2º;B;2;NA\n2023;3º;C;1;1\n;1;A;9;9"}
    listing = spark.createDataFrame([(f"x/{n}.csv", bytearray(b.encode("latin-1"))) for n, b in bodies.items()], "path string, content binary")
    typed = silver.silver_bank_complaints(spark, odd).limit(0)
    rows = [(2023, 1, "A", Decimal("1.50"), 5), (2023, 2, "B", None, 9), (None, 1, "A", Decimal(1), 1)]
    loaded = spark.createDataFrame(rows, "ano int, trimestre int, instituicao_financeira string, indice decimal(10,2), qtd_total_reclamacoes long")
    got = raw_check.differences(raw_check.file_figures(listing), typed.unionByName(loaded, allowMissingColumns=True)).collect()
    assert sorted(map(tuple, got)) == [(2023, 1, "A", "qtd_total_reclamacoes", 5, [7, 8], 2), (2023, 2, "B", "indice", None, [2], 1)]
    assert raw_check.file_api_value_differences(spark, odd).where("array_contains(valores_arquivo, valor_api)").count() == 0
