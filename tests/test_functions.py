"""Column functions on hand-computed cases, including odd values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from regrank.functions import (
    BANK_TOP_PREFIXES,
    TOP_PREFIXES,
    blank_to_null,
    bucket_category,
    first_char_int,
    first_digit_run,
    parse_comma_decimal,
    parse_count,
    parse_grouped_decimal,
    parse_integral,
    rate_per_million,
    ratio_per_million_of_sums,
    risk_tier,
    strip_marker,
)
from regrank.functions.text import normalize_name


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_text_cleaning(spark):
    assert _one(spark, blank_to_null, [" ", " 007 ", None, "a"]) == [None, "007", None, "a"]
    assert _one(spark, first_char_int, ["2º", " 3º ", "4", "", None]) == [2, 3, 4, None, None]
    assert _one(spark, first_digit_run, ["2º trimestre", "semestre", "1º semestre", None]) == [2, None, 1, None]
    assert _one(spark, strip_marker, ["ALFA (conglomerado)", "ALFA (CONGLOMERADO)", "A (conglomerado) (conglomerado)"]) \
        == ["ALFA", "ALFA (CONGLOMERADO)", "A"]


def test_number_parsers(spark):
    assert _one(spark, parse_grouped_decimal, ["1.234,56", "58,84", "4.5", " ", None]) == \
        [Decimal("1234.56"), Decimal("58.84"), Decimal("45.00"), None, None]
    assert _one(spark, parse_comma_decimal, ["4,5", "4.5", None]) == [Decimal("4.5"), Decimal("4.5"), None]
    assert _one(spark, parse_count, ["300", " 12 ", "", " ", "NA", "n/a", "NULL", None]) == \
        [300, 12, None, None, None, None, None, None]
    assert _one(spark, parse_integral, ["12", "12.0", None]) == [12, 12, None]


def test_rates(spark):
    df = spark.createDataFrame([(7, 9), (1, 1600000), (5, 0), (5, None), (None, 9), (1, 8)], "n bigint, d bigint")
    got = [r[0] for r in df.select(rate_per_million("n", "d")).collect()]
    assert got == [Decimal("777777.78"), Decimal("0.63"), None, None, None, Decimal("125000.00")]
    got = [r[0] for r in df.select(ratio_per_million_of_sums("n", "d")).collect()]
    assert got == [Decimal("777777.78"), Decimal("0.63"), None, None, None, Decimal("125000.00")]
    assert df.select(rate_per_million("n", "d").alias("r")).schema["r"].dataType.simpleString() == "decimal(27,2)"


def test_risk_tier_boundaries(spark):
    cases = [(1001, "1.9", "CRÍTICO"), (1000, "1.9", "ALTO"), (1001, "2.0", "ALTO"), (500, "2.9", "MÉDIO"),
             (501, "3.0", "MÉDIO"), (100, "1.0", "BAIXO"), (101, "3.5", "BAIXO"), (None, "1.0", None),
             (2000, None, None)]
    df = spark.createDataFrame([(v, s) for v, s, _ in cases], "v bigint, s string")
    got = [r[0] for r in df.select(risk_tier(F.col("v"), F.col("s").cast("decimal(10,6)"))).collect()]
    assert got == [t for _, _, t in cases]


def test_category_buckets(spark):
    vals = ["Mais de quatro milhões", "top 10", None, "Top 15", " Top 15"]
    assert _one(spark, lambda c: bucket_category(c, BANK_TOP_PREFIXES), vals) == \
        ["Top", "Demais", "Demais", "Top", "Demais"]
    assert _one(spark, lambda c: bucket_category(c, TOP_PREFIXES), vals) == \
        ["Demais", "Demais", "Demais", "Top", "Demais"]


def test_header_normalization_examples():
    assert normalize_name("Instituição financeira") == "instituicao_financeira"
    assert normalize_name("Clientes - CCS") == "clientes_ccs"
    assert normalize_name("_data_carga") == "data_carga"
    assert normalize_name("NotaFinal") == "notafinal"
