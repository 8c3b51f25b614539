"""Tests for column expressions: rounding, text normalization and CSV parsing."""

import csv
import io
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from epimart.functions.conditions import classify
from epimart.functions.csv_fields import field_text, split_record
from epimart.functions.rates import (
    Ratio,
    is_rate_at_most,
    exact_mean,
    exact_percent,
    percent,
)
from epimart.functions.seasons import monthly_estimate
from epimart.functions.text import area_type, standard_code, standard_name, standard_sex
from epimart.operators.rows import create_literal_df
from epimart.vocabulary import FEMALE, MALE


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in create_literal_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_exact_percent_matches_fraction_arithmetic(spark):
    rng = random.Random(1)
    pairs = [
        (23, 160),
        (-23, 160),
        (1, 20000),
        (10**14, 2 * 10**18 + 1),
        (2**62, 3 * 2**60),
    ]
    pairs += [
        (rng.randint(-5000, 5000), rng.choice([7, 160, 800, 4000])) for _ in range(500)
    ]

    def compute_expected_percent(numerator, denominator):
        hundredths = math.floor(
            Fraction(10000 * abs(numerator), denominator) + Fraction(1, 2)
        )
        return Decimal(hundredths).copy_sign(numerator) / 100

    actual = evaluate(spark, exact_percent("a", "b"), "a bigint, b bigint", pairs)
    assert actual[:4] == [
        Decimal("14.38"),
        Decimal("-14.38"),
        Decimal("0.01"),
        Decimal("0.00"),
    ]
    assert actual == [compute_expected_percent(*pair) for pair in pairs]


@pytest.mark.parametrize("rate", [exact_percent, percent])
def test_rate_is_null_for_zero_denominator_or_null_input(spark, rate):
    assert (
        evaluate(spark, rate("a", "b"), "a int, b int", [(1, 0), (1, None), (None, 1)])
        == [None] * 3
    )


def test_exact_mean_rounds_only_once(spark):
    # The mean is 0.00499975, which would become 0.01 if first rounded to six decimal places.
    rates_df = spark.range(20001).selectExpr(
        "CAST(if(id < 10000, 0.01, 0) AS decimal(18,2)) AS rate"
    )
    assert rates_df.agg(exact_mean("rate")).first()[0] == 0


def test_rates_are_compared_beyond_double_precision(spark):
    n = 10**10
    rows = [(n, n + 1, n + 1, n + 2), (n + 1, n + 2, n, n + 1), (1, 3, 2, 6)]
    comparison = is_rate_at_most(Ratio("a", "b"), Ratio("c", "d"))
    assert evaluate(spark, comparison, "a long, b long, c long, d long", rows) == [
        True,
        False,
        True,
    ]


def test_monthly_estimates_round_half_to_even(spark):
    rows = [(1206, 6), (1206, 12), (1218, 6), (19636, 2), (19636, 3)]
    actual = evaluate(
        spark, monthly_estimate("total", F.col("month")), "total long, month int", rows
    )
    assert actual == [100, 100, 102, 1778, 1800]


def test_classify_uses_first_matching_rule(spark):
    size_category = classify({"large": F.col("n") > 10, "some": F.col("n") > 0}, "none")
    assert evaluate(spark, size_category, "n int", [(11,), (10,), (0,), (None,)]) == [
        "large",
        "some",
        "none",
        "none",
    ]


@pytest.mark.parametrize(
    ("standard", "spellings"),
    [
        (
            standard_code,
            {"70000001 ": "070000001", "07.00000012": "0700000012", "n/a": None},
        ),
        (
            standard_name,
            {
                " kab.\t\N{NO-BREAK SPACE}énam ": "KABUPATEN ÉNAM",
                "KAB.A": "KAB.A",
                " ": None,
            },
        ),
        (
            standard_sex,
            {"l": MALE, " perempuan ": FEMALE, "TIDAK DIKETAHUI": None, None: None},
        ),
    ],
)
def test_text_normalization_is_idempotent(spark, standard, spellings):
    rows = [(text,) for text in (*spellings, *spellings.values())]
    assert evaluate(spark, standard("text"), "text string", rows) == 2 * list(
        spellings.values()
    )


def test_area_type_is_derived_from_name_prefix(spark):
    names = [("  kota A",), ("Kab. B",), ("\N{NO-BREAK SPACE}KOTA C",), ("",)]
    assert evaluate(spark, area_type("n"), "n string", names) == [
        "URBAN",
        "RURAL",
        "UNKNOWN",
        "UNKNOWN",
    ]


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['long, "quoted" note ' * 20000, "", "x"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = [(line,) for line in buffer.getvalue().splitlines()]

    actual = evaluate(
        spark,
        F.transform(split_record(F.col("line")), field_text),
        "line string",
        lines,
    )
    assert actual == [[field or None for field in record] for record in records]
