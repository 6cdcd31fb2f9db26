"""Column -> Column expressions used by the typed and analytic tables."""

from regrank.functions.metrics import (
    BANK_TOP_PREFIXES,
    DEFAULT_RISK_RULES,
    RISK_TIERS,
    TOP_PREFIXES,
    RiskRule,
    risk_tier,
    severity_position,
)
from regrank.functions.numbers import (
    exact_mean,
    parse_comma_decimal,
    parse_count,
    parse_grouped_decimal,
    parse_integral,
    rate_per_million,
    ratio_per_million_of_sums,
)
from regrank.functions.text import (
    CONGLOMERATE_MARKER,
    NULL_TOKENS,
    blank_to_null,
    bucket_category,
    clean_header_name,
    first_char_int,
    first_digit_run,
    normalize_name,
    null_token_to_null,
    starts_with_any,
    strip_marker,
    trimmed,
)

__all__ = [
    "BANK_TOP_PREFIXES", "CONGLOMERATE_MARKER", "DEFAULT_RISK_RULES", "NULL_TOKENS",
    "RISK_TIERS", "TOP_PREFIXES", "RiskRule", "blank_to_null", "bucket_category",
    "clean_header_name", "exact_mean", "first_char_int", "first_digit_run",
    "normalize_name", "null_token_to_null", "parse_comma_decimal", "parse_count",
    "parse_grouped_decimal", "parse_integral", "rate_per_million",
    "ratio_per_million_of_sums", "risk_tier", "severity_position", "starts_with_any",
    "strip_marker", "trimmed",
]
