"""Summaries of methodology documents: the sentences most like all others.

Every sentence passes its weight on to the sentences it shares words with, in
proportion to how much they share, until the weights settle.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.functions.text import spoken_words
from regrank.plans.sinks import write_table
from regrank.session import work_folder
from regrank.sources.tables import read_table

SENTENCES = 3
# Lines that describe changes and files, not the method.
SKIPPED = ("Alteração em ", "Arquivo ")
DAMPING = 0.85
SETTLED, EQUAL = 1e-9, 1e-6


def sentences(text: str | None) -> list[str]:
    """Distinct sentences of a document's body, in order."""
    found = [s.strip() for line in re.split(r"\r?\n", text or "")[1:] if not line.startswith(SKIPPED)
             for s in re.split(r"(?<=[.!?])\s+", line)]
    return list(dict.fromkeys(s for s in found if s))


def centrality(held: list[str]) -> np.ndarray:
    """Weight of each sentence; weights add up to one."""
    n = len(held)
    words = [set(spoken_words(s)) for s in held]
    places = {w: i for i, w in enumerate(sorted(set().union(*words)))}
    has = np.zeros((n, len(places)))
    for row, own in zip(has, words):
        row[[places[w] for w in own]] = 1
    shared, sizes = has @ has.T, has.sum(1)
    alike = shared / np.maximum(sizes[:, None] + sizes - shared, 1)
    np.fill_diagonal(alike, 0)
    given = alike.sum(1, keepdims=True)
    # a sentence without shared words gives to all alike
    passed = np.where(given > 0, alike / np.where(given > 0, given, 1), 1 / n)
    score = np.full(n, 1 / n)
    while True:
        new = (1 - DAMPING) / n + DAMPING * score @ passed
        if np.abs(new - score).max() <= SETTLED:
            return new
        score = new


def summary(held: list[str], most: int = SENTENCES) -> str | None:
    """The ``most`` weightiest sentences in their order; of equal ones the earlier."""
    if not held:
        return None
    left = dict(enumerate(centrality(held)))
    chosen = []
    while left and len(chosen) < most:
        top = max(left.values())
        chosen.append(next(i for i, s in left.items() if s >= top - EQUAL))
        del left[chosen[-1]]
    return " ".join(held[i] for i in sorted(chosen))


def summarize(docs: DataFrame) -> DataFrame:
    """(doc_id, file_name, frases, resumo) per row of ``docs``; a null text has no sentences."""
    def run(batches):
        for b in batches:
            held = [sentences(t) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "file_name": b["file_name"], "frases": [len(h) for h in held],
                                "resumo": [summary(h) for h in held]})
    return docs.select("doc_id", "file_name", F.col("text")).mapInPandas(run, "doc_id long, file_name string, frases int, resumo string")


def document_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Writes the summaries of all methodology documents in a fresh folder and returns them."""
    out = work_folder(spark, "summaries")
    write_table(summarize(read_table(spark, root, "methodology_documents")), out, "document_summaries")
    return read_table(spark, out, "document_summaries")
