"""Language identification in two steps: the language family, then the language within it.

Linear support vector machines on byte trigrams decide both steps: one for
each family against the rest, and one for each pair of languages of a family,
whose wins are counted.  Related languages are thus told apart by machines that
have seen nothing but the two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.llm.common import whole_text
from regrank.sources.tables import read_table

# Families of languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
    "turkic": ("tr", "az", "kk", "uz"),
    "uralic": ("fi", "et", "hu"),
    "indic": ("hi", "mr", "ne", "bn", "gu", "pa"),
}
FEATURES = 4096
# Labelled documents per language, about, that the machines are fitted on.  The
# driver holds FEATURES * 4 bytes for each.
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"

_FOLD = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def trigram_shares(text: str) -> np.ndarray:
    """Share of each hashed byte trigram in the whole lower-cased text; what is no letter counts as a blank."""
    line = b" ".join(text.lower().encode("utf-8", "replace").translate(_FOLD).split())
    b = np.frombuffer(b" " + line + b"  ", np.uint8).astype(np.uint32)
    code = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)) >> 20
    return (np.bincount(code, minlength=FEATURES) / len(code)).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights and, last, the bias of a linear SVM for labels +1 and -1; both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w, mean = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for t in range(1, steps + 1):
        wrong = y * (x @ w) < 1
        w += (2.0 / np.sqrt(t)) * ((share * y * wrong) @ x - penalty * w)
        mean += (w - mean) / t
    return mean


@dataclass
class LanguageModel:
    """Machines of both steps; ``scale`` evens out frequent and rare trigrams."""

    scale: np.ndarray
    families: list[str]
    family_weights: np.ndarray
    members: dict[str, list[str]]
    pair_weights: dict[str, np.ndarray]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0.5 to 1, from the narrowest margin that decided) of each text."""
        x = np.stack([trigram_shares(t) for t in texts]) * self.scale
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        margins = x @ self.family_weights.T
        family = margins.argmax(1)
        sure = np.abs(margins.max(1)) if len(self.families) > 1 else np.full(len(x), np.inf)
        found = np.empty(len(x), object)
        for f, name in enumerate(self.families):
            rows, langs = np.flatnonzero(family == f), self.members[name]
            if not len(rows):
                continue
            wins, least = np.zeros((len(rows), len(langs))), np.full((len(rows), len(langs)), np.inf)
            for (i, j), w in zip(combinations(range(len(langs)), 2), self.pair_weights[name]):
                m = x[rows] @ w
                wins[:, i] += m >= 0
                wins[:, j] += m < 0
                for k in (i, j):
                    least[:, k] = np.minimum(least[:, k], np.abs(m))
            best = wins.argmax(1)
            found[rows] = np.array(langs, object)[best]
            sure[rows] = np.minimum(sure[rows], least[np.arange(len(rows)), best])
        return found.tolist(), 1 / (1 + np.exp(-2 * np.minimum(sure, 20)))


def fit_languages(features: np.ndarray, langs: list[str], families: dict = FAMILIES) -> LanguageModel:
    """The machines, from one row of trigram shares per labelled text."""
    family_of = {lang: name for name, members in families.items() for lang in members}
    langs_seen = np.array(langs, object)
    members: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        members.setdefault(family_of.get(lang, f"only {lang}"), []).append(lang)
    scale = (1 / np.sqrt(features.mean(0) + 1e-5)).astype(np.float32)
    x, names = features * scale, sorted(members)
    against_rest = [fit_svm(x, np.where(np.isin(langs_seen, members[f]), 1, -1)) for f in names]
    pairs = {}
    for f in names:
        fitted = []
        for a, b in combinations(members[f], 2):
            at = np.isin(langs_seen, [a, b])
            fitted.append(fit_svm(x[at], np.where(langs_seen[at] == a, 1, -1)))
        pairs[f] = np.array(fitted)
    return LanguageModel(scale, names, np.array(against_rest), members, pairs)


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """A model from about ``per_language`` rows of each language of (doc_id, text, lang).

    Rows are drawn by a hash of their id, at a rate that follows the language's
    count, so no text is shuffled.  None if no row has a language and a text.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r[0]: r[1] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    rate = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53) < F.element_at(rate, F.col("lang"))

    @F.pandas_udf("binary")
    def shares(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: trigram_shares(t).tobytes())

    rows = usable.where(drawn).select("lang", shares("text").alias("shares")).collect()
    if not rows:
        return None
    return fit_languages(np.stack([np.frombuffer(r.shares, np.float32) for r in rows]), [r.lang for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), from the whole text alone.

    A null text, one without any letter, and every text when there is no model
    get ``und`` and score 0.  Columns of the two names are replaced.
    """
    @F.pandas_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            # 256 texts at a time keep the feature table small
            parts = [model.predict(texts[i:i + 256].tolist()) for i in range(0, len(texts), 256)]
            yield pd.DataFrame({"lang": [lang for p in parts for lang in p[0]],
                                "score": np.concatenate([p[1] for p in parts]) if parts else np.zeros(0)})

    kept = docs.drop("lang_pred", "score")
    if model is None:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    lettered = whole_text().rlike(r"\p{L}")
    found = kept.withColumn("__found", predict(whole_text())).withColumn("__lettered", lettered)
    return found.withColumns({
        "lang_pred": F.when(F.col("__lettered"), F.col("__found.lang")).otherwise(UNKNOWN),
        "score": F.when(F.col("__lettered"), F.col("__found.score")).otherwise(0.0)}).drop("__found", "__lettered")


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language and confidence of every document; held-out documents were not learned from."""
    docs = read_table(spark, root, "documents")
    model = learn_languages(docs.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id", "text", "lang"))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
