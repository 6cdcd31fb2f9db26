"""Business metrics as column expressions: risk tiers and category buckets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from regrank.functions.text import _c

# Category prefixes that count as the large-institution bucket.  Bank
# complaints also treat "Mais de quatro..." (more than four million
# customers) as the top bucket; the other datasets only use "Top".
BANK_TOP_PREFIXES = ("Top", "Mais de quatro")
TOP_PREFIXES = ("Top",)

# Risk tiers from most to least severe.
RISK_TIERS = ("CRÍTICO", "ALTO", "MÉDIO", "BAIXO")


@dataclass(frozen=True)
class RiskRule:
    """One tier: complaint volume above ``min_volume`` and score below ``max_score``."""

    tier: str
    min_volume: int
    max_score: float


# Default thresholds, checked in order; anything else is the lowest tier.
DEFAULT_RISK_RULES = (
    RiskRule("CRÍTICO", 1000, 2.0),
    RiskRule("ALTO", 500, 3.0),
    RiskRule("MÉDIO", 100, 3.5),
)


def risk_tier(volume: str | Column, score: str | Column,
              rules: tuple[RiskRule, ...] = DEFAULT_RISK_RULES,
              default_tier: str = "BAIXO") -> Column:
    """Combined risk tier; NULL when volume or score is NULL."""
    v, s = _c(volume), _c(score)
    expr = None
    for r in rules:
        cond = (v > F.lit(r.min_volume)) & (s < F.lit(r.max_score))
        expr = F.when(cond, F.lit(r.tier)) if expr is None else expr.when(cond, F.lit(r.tier))
    expr = expr.otherwise(F.lit(default_tier))
    return F.when(v.isNull() | s.isNull(), F.lit(None).cast("string")).otherwise(expr)


def severity_position(col: str | Column, labels: tuple[str, ...] = RISK_TIERS) -> Column:
    """Position of a label in the severity list (1 = most severe), for sorting."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), _c(col))
