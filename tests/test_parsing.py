"""Feed text parsing: small made-up cells with every kind of dirt."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from outletlens.functions import parsing


@pytest.mark.parametrize("text, expected", [
    ("1.5", 1.5), (" 1,234.50 ", 1234.5), ("$12", 12.0), ("$-110.46", -110.46), ("31.2%", 0.312),
    ("1.5e3", 1500.0), ("4.100e-01", 0.41), (".5", 0.5), ("5.", 5.0), ("+7", 7.0),
    ("x", None), ("", None), (" ", None), ("NA", None), ("n/a", None), ("NaN", None), ("null", None),
    ("none", None), ("-", None), ("?", None), (None, None), ("1d", None), ("Infinity", None),
    ("0x1p3", None), ("1.2.3", None), ("$$5", None), ("1e", None), ("5 %", None),
])
def test_parse_number(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parsing.parse_number(F.col("t")).alias("v")).first()
    assert row["v"] == expected


@pytest.mark.parametrize("text, expected", [("12", 12), ("12.0", 12), ("12.5", None), ("1,200", 1200),
                                            ("1.2e3", 1200), ("-", None)])
def test_parse_count(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parsing.parse_count(F.col("t")).alias("v")).first()
    assert row["v"] == expected


def test_bad_cells_and_categories(spark):
    # Made-up feed lines: one good, one with two unparsable cells and one missing token.
    from outletlens import presets

    cols = presets.MEASURES
    good = ["1"] * len(cols)
    bad = ["x", "12.5"] + ["NA"] + ["2"] * (len(cols) - 3)
    schema = "restaurantid long, cat string, " + ", ".join(f"{c} string" for c in cols)
    df = spark.createDataFrame([(1, " Thai ", *good), (2, "  ", *bad)], schema)
    out = parsing.parse_text_columns(df.withColumnRenamed("cat", "cuisinetype"), cols, ["cuisinetype"],
                                     [F.col("restaurantid")]).orderBy("restaurantid").collect()
    assert out[0]["bad_cells"] == 0 and out[0]["cuisinetype"] == "Thai"
    # growthfactor 'x' is unparsable; aov '12.5' is a valid double; monthlyorders 'NA' is a missing token.
    assert out[1]["bad_cells"] == 1 and out[1]["aov"] == 12.5 and out[1]["cuisinetype"] is None


def test_generated_methods_are_short_enough_to_compile(spark, capsys):
    from outletlens import presets
    from outletlens.operators import cleaning

    text = [presets.NAME, *presets.CATEGORIES, *presets.MEASURES]
    schema = "restaurantid long, as_of date, loaded_at timestamp, batch_id long, source_id int, line_no int, " \
        + ", ".join(f"{c} string" for c in text)
    cleaning.parse_lines(spark.createDataFrame([], schema)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # Java interprets longer methods


def test_header_standardisation(spark):
    df = spark.createDataFrame([("RestaurantID",), ("Delivery Radius (KM)",), (" Share-UE",)], "h string")
    got = [r["s"] for r in df.select(parsing.standard_column_name(F.col("h")).alias("s")).collect()]
    assert got == ["restaurantid", "delivery_radius_km", "_shareue"]
