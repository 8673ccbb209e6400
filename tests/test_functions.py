"""Tests for column expressions against plain Python references. All malformed text is synthetic."""

import re
from datetime import date, datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from burbuja.functions.calendar import seconds_between, time_bucket, week_index
from burbuja.functions.parsing import (
    is_well_formed,
    parse_date,
    parse_integer,
    split_fields,
)
from burbuja.functions.text import normalize_name, shape, clean_whitespace
from burbuja.reports.products import litres_per_unit
from burbuja.rules.cleansing import validate_lines
from burbuja.sources.warehouse import Warehouse
from tests import awkward, helpers


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def text_lists_strategy(alphabet):
    return st.lists(st.text(alphabet, max_size=12), min_size=60, max_size=120)


@given(text_lists_strategy("aÁñÜ \t\n\x0b\f\r\xa0 \x85\U0001f964"))
def test_whitespace_and_name_normalization(spark, values):
    actual = evaluate(
        spark,
        F.array(
            clean_whitespace("x"),
            clean_whitespace(clean_whitespace("x")),
            normalize_name("x"),
        ),
        values,
    )
    assert actual == [
        [
            helpers.normalize_whitespace(v),
            helpers.normalize_whitespace(v),
            helpers.fold_case_and_accents(v),
        ]
        for v in values
    ]


@given(text_lists_strategy("0199+-. \xa0\n"))
@example(awkward.BAD_NUMBERS + ["0" * 30 + "7", "-0", "12\x7f", "٣"])
@example(
    [
        str(sign * 2**bits + offset)
        for sign in (1, -1)
        for bits in (31, 63)
        for offset in (-1, 0)
    ]
)
def test_parse_integer(spark, values):
    actual = evaluate(
        spark, F.array(parse_integer("x"), parse_integer("x", "int")), values
    )
    assert actual == [
        [helpers.to_integer(v), helpers.to_integer(v, 32)] for v in values
    ]


def test_parse_date(spark):
    values = awkward.BAD_DATES + [
        template.format(y=year, m=month, d=day)
        for template in (
            "{y:04}-{m:02}-{d:02}",
            "\xa0{d:02}/{m:02}/{y:04}\n",
            "{y}-{m}-{d}",
        )
        for year in (0, 1, 1582, 1900, 2000, 2024, 9999, 10000)
        for month in (0, 2, 3, 10, 13)
        for day in (0, 10, 29, 31, 32)
    ]
    assert evaluate(spark, parse_date("x"), values) == [
        helpers.to_date(v) for v in values
    ]


def test_parse_date_with_custom_formats(spark):
    actual = evaluate(
        spark, parse_date("x", ["yyyyMMdd", "d.M.yy"]), ["20240305", "5.3.24", "5/3/24"]
    )
    assert actual == [date(2024, 3, 5), date(2024, 3, 5), None]
    with pytest.raises(ValueError, match="may only use"):
        parse_date("x", ["dd MMM yyyy"])


@given(text_lists_strategy('a,,"" \r'))
@example(['"a""b",",",""', 'a,b,"' + '""x' * 20_000 + '"', "a,b," + '"' * 20_001, ",,"])
def test_csv_line_validation_and_splitting(spark, lines):
    fields = F.when(is_well_formed(F.col("x"), ",", 3), split_fields(F.col("x"), ","))
    split_lines = [helpers.split_line(line, ",") for line in lines]
    assert evaluate(spark, fields, lines) == [
        s if s and len(s) == 3 else None for s in split_lines
    ]


def test_shape_masks_digits_and_letters(spark):
    values = ["05/03/2024", "12 cajas", "１２ñu\t", "", None]
    assert evaluate(spark, shape("x"), values) == [
        "99/99/9999",
        "99 A",
        "１２A\t",
        "",
        None,
    ]


def test_litres_per_unit(spark):
    litres = {
        "Cola 330 ml": 0.33,
        "Uva 1,5\xa0\tL X6": 9.0,
        "7 latas 2l x12 500 ml": 24.0,
        "1.2.5 l": 2.5,
        "2 l  y x6": 2.0,
        "500mlx6": None,
        None: None,
    }
    assert evaluate(spark, litres_per_unit("x"), litres) == pytest.approx(
        list(litres.values())
    )


def test_weeks_start_on_monday(spark):
    days = [date(1969, 12, 28), date(1969, 12, 29), date(1970, 1, 4), date(1970, 1, 5)]
    assert evaluate(spark, week_index("x"), days, "date") == [-1, 0, 0, 1]


def test_timestamp_ntz_ignores_daylight_saving_time(spark):
    midnight = F.expr("TIMESTAMP_NTZ '2024-03-10 00:00:00'")
    elapsed = F.array(
        seconds_between(midnight, F.col("x")),
        time_bucket("x", 3600) - time_bucket(midnight, 3600),
    )
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 4, 0, 0, 999_999)]
    assert evaluate(spark, elapsed, timestamps, "timestamp_ntz") == [
        [9000, 2],
        [14400, 4],
    ]


def test_validate_lines_codegen_stays_under_jit_method_size_limit(spark, tiny, capsys):
    # The JVM never JIT-compiles methods over 8000 bytes; interpreting them is several times slower.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    warehouse = Warehouse(spark, tiny)
    validate_lines(warehouse["operaciones_crudas"], warehouse.dimensions).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
