"""Lasting changes in an institution's complaint rate.

The quarterly rates of an institution are divided into runs of at least four
quarters.  Each run is described by its mean; a further run must pay for itself
by a penalty that grows with the noise between neighbouring quarters.  The
cheapest division is found exactly, quarter by quarter.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.functions.text import strip_marker
from regrank.plans import gold, silver

SHORTEST = 4
ROUNDING = 1e-9


def best_cuts(x: np.ndarray, shortest: int = SHORTEST) -> tuple[int, ...]:
    """Where the runs of the cheapest division begin, the first one left out.

    Of divisions that cost the same but for rounding, the one with fewer and
    then earlier cuts is taken.
    """
    n = len(x)
    if n < 2 * shortest:
        return ()
    penalty = np.mean(np.diff(x) ** 2) * math.log(n)  # twice half the mean squared step
    centred = x - x.mean()
    sums, squares = (np.append(0.0, np.cumsum(v)) for v in (centred, centred ** 2))

    def cost(a: int, b: int) -> float:
        return max(squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a), 0.0)

    near = ROUNDING * (1 + squares[n])
    best: list[tuple[float, tuple[int, ...]] | None] = [None] * (n + 1)
    for end in range(shortest, n + 1):
        best[end] = (cost(0, end), ())
        for cut in range(shortest, end - shortest + 1):
            total, cuts = best[cut][0] + cost(cut, end) + penalty, (*best[cut][1], cut)
            held = best[end]
            if total < held[0] - near or (total <= held[0] + near and (len(cuts), cuts) < (len(held[1]), held[1])):
                best[end] = (total, cuts)
    return best[n][1]


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values(["ano", "trimestre"], ignore_index=True)
    rate = series["taxa"].to_numpy()
    cuts = best_cuts(np.log1p(rate))
    edges = [0, *cuts, len(rate)]
    rows = [(series["instituicao_financeira"][0], series["ano"][b], series["trimestre"][b], rate[a:b].mean(), rate[b:c].mean(), b - a, c - b)
            for a, b, c in zip(edges, cuts, edges[2:])]
    return pd.DataFrame(rows, columns=["instituicao_financeira", "ano", "trimestre", "taxa_antes", "taxa_depois",
                                       "trimestres_antes", "trimestres_depois"])


def level_shifts(measures: DataFrame) -> DataFrame:
    """The quarters in which a rate moved to a new level; institutions without any give no rows.

    Names that differ only in the conglomerate marker are summed.  Rows with a
    null name, period, complaints or customers take no part, nor do quarters without customers.
    """
    needed = ["instituicao_financeira", "ano", "trimestre", "qtd_reclamacoes", "qtd_total_clientes_ccs_scr"]
    rates = (measures.dropna(subset=needed)
             .groupBy(strip_marker("instituicao_financeira").alias("instituicao_financeira"), "ano", "trimestre")
             .agg(F.sum("qtd_reclamacoes").alias("n"), F.sum("qtd_total_clientes_ccs_scr").alias("base")).where("base > 0")
             .select("instituicao_financeira", "ano", "trimestre", (F.lit(1e6) * F.col("n") / F.col("base")).alias("taxa")))
    # a group holds one row per quarter
    return rates.groupBy("instituicao_financeira").applyInPandas(
        _shifts, "instituicao_financeira string, ano int, trimestre int, taxa_antes double, taxa_depois double, "
                 "trimestres_antes int, trimestres_depois int")


def complaint_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Lasting changes in the complaint rates of all institutions."""
    return level_shifts(gold.complaint_measures(silver.silver_bank_complaints(spark, root)))
