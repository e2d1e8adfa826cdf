"""Unit tests for the column expression helpers. All malformed strings are synthetic."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendmart.functions.columns import (
    as_array,
    as_struct,
    cache_per_context,
    lookup,
    quote,
)
from lendmart.functions.csv_text import non_blank_lines, first_line, split_csv_line
from lendmart.functions.dates import index_range, month_index, month_start
from lendmart.functions.numbers import finite_or_null, safe_divide, sum_or_zero
from lendmart.functions.parsing import (
    duration_in_months,
    lenient_date,
    lenient_double,
    lenient_int,
    stripped_double,
    stripped_int,
)
from lendmart.functions.running_sum import combine_amount_parts, split_amount
from tests.comparison import assert_same_rows

SAMPLE_DATE = date(2023, 6, 5)

PARSING_CASES = {
    lenient_date: {
        **dict.fromkeys(
            [
                "2023-06-05",
                "2023-6-5",
                " 2023-06-05\t",
                "2023-06-05T23:59:59Z",
                "2023-06-05 noon",
            ],
            SAMPLE_DATE,
        ),
        "2023": date(2023, 1, 1),
        "2023-6": date(2023, 6, 1),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "05/06/2023",
                "23-06-05",
                "2023-06-05x",
                "2023-06 5",
                "２０２３",
                "",
                None,
            ]
        ),
        **dict.fromkeys(["+2023-06-05", "02023-06-05", "0000-06-05", "202306"]),
    },
    lenient_int: {
        **{
            "7": 7,
            " +7\x7f": 7,
            "28.9": 28,
            "-28.9": -28,
            "3.": 3,
            "2147483647": 2**31 - 1,
            "-2147483648": -(2**31),
        },
        **dict.fromkeys(
            ["2147483648", "1e2", "7_", "1,250", "1 2", "1.2.3", "３", "-", "", None]
        ),
    },
    lenient_double: {
        **{
            "3": 3.0,
            " -.5\n": -0.5,
            "1.2E+07": 1.2e7,
            "2d": 2.0,
            "2F": 2.0,
            "\x7f4": 4.0,
            "1e999": inf,
        },
        **{
            "NaN": nan,
            "\tNaN ": nan,
            "nan": nan,
            "Inf": inf,
            "+infinity": inf,
            "-INF": -inf,
        },
        **dict.fromkeys(
            [
                "-NaN",
                "+NaN",
                "-nan",
                "640.25_",
                "1,250.00",
                "1 2",
                "1\x7f2",
                "n/a",
                "３",
                "e5",
                "",
                None,
            ]
        ),
    },
    stripped_int: {"23_": 23, "_2_3": 23, "_": None, None: None},
    stripped_double: {"__9000__": 9000.0, "640.25_": 640.25, "_": None, None: None},
    duration_in_months: {
        **{
            "22 Years and 1 Months": 265,
            "4 Months, 2 Years": 28,
            "1 Years 2 Years 3 Months": 15,
        },
        **dict.fromkeys(
            [
                "1 Year and 1 Month",
                "5 Months",
                "2 years and 4 months",
                "999999999 Years 1 Months",
                None,
            ]
        ),
    },
    first_line: {
        "a,b\r\nc": "a,b",
        " \t\r\n\n x\ny": " x",
        " \n": None,
        "": None,
        None: None,
    },
    non_blank_lines: {
        "a\r\n\n \t\nb\n": ["a", "b"],
        "a\rb": ["a\rb"],
        "": [],
        None: [],
    },
    split_csv_line: {
        "a,, b ,": ["a", None, " b ", None],
        '"a,b","",c': ["a,b", None, "c"],
        r'"say \"hi\"","\\",back\slash': ['say "hi"', "\\", "back\\slash"],
        '"' + "x\\\\," * 50_000 + '"': ["x\\," * 50_000],
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("read", PARSING_CASES)
def test_parsing_is_independent_of_ansi_mode(spark, configure, read, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    raw_df = spark.range(1).select(
        F.explode(F.lit(list(PARSING_CASES[read]))).alias("raw")
    )
    assert_same_rows(raw_df.select("raw", read("raw")), PARSING_CASES[read].items())


def test_parsers_accept_non_string_columns(spark):
    typed_df = spark.sql(
        "SELECT TIMESTAMP'2023-06-05 23:00:00' AS moment, 28.9D AS age, 7 AS amount"
    )
    parsed_df = typed_df.select(
        lenient_date("moment"), stripped_int("age"), lenient_double("amount")
    )
    assert_same_rows(parsed_df, [(SAMPLE_DATE, 28, 7.0)])


def test_quoted_column_names_support_special_characters(spark):
    name = "a.b `c`"
    result_df = (
        spark.range(1)
        .toDF(name)
        .select(quote(name), as_struct([name]), as_array([name]))
    )
    assert_same_rows(result_df, [(0, {name: 0}, [0])])


def test_cached_column_is_reusable_on_both_sides_of_join(spark):
    make_key = cache_per_context(lambda offset: (F.col("id") + offset).alias("key"))
    assert make_key(1) is make_key(1) is not make_key(2)
    assert_same_rows(
        spark.range(2)
        .select(make_key(1))
        .join(spark.range(1, 3).select(make_key(1)), "key"),
        [(2,)],
    )


def test_lookup_returns_null_for_unknown_and_null_keys(spark):
    lookup_columns = [
        lookup({"it's": [1.5]}, F.lit(key).cast("string"))
        for key in ("it's", "other", None)
    ]
    assert_same_rows(spark.range(1).select(lookup_columns), [([1.5], None, None)])


def test_sum_or_zero_returns_zero_when_no_rows_match(spark):
    sums = [
        sum_or_zero("id"),
        sum_or_zero("id", where=F.col("id") > 1),
        sum_or_zero("id", where=F.lit(False)),
    ]
    assert_same_rows(spark.range(4).agg(*sums), [(6, 5, 0)])


def test_safe_divide_returns_zero_for_null_or_non_positive_denominator(spark):
    cases = [
        (50.0, 100.0, 0.5),
        (-50.0, 100.0, -0.5),
        (None, 100.0, None),
        (1.0, nan, nan),
    ]
    cases += [(50.0, 0.0, 0.0), (50.0, -5.0, 0.0), (50.0, None, 0.0), (None, None, 0.0)]
    operands_df = spark.createDataFrame(
        [case[:2] for case in cases], "a double, b double"
    )
    assert_same_rows(operands_df.select("*", safe_divide("a", "b")), cases)


def test_non_finite_values_become_null(spark):
    result_df = spark.range(1).select(
        *(finite_or_null(F.lit(value)) for value in (1e308, -(2**31), nan, inf, -inf))
    )
    assert_same_rows(result_df, [(1e308, -(2.0**31), None, None, None)])


def test_month_range_crosses_year_boundary_and_is_empty_when_reversed(spark):
    first = month_index(F.lit(date(2023, 12, 31)))
    last = month_index(F.lit(date(2024, 1, 2)))
    months_df = spark.range(1).select(
        F.explode(index_range(first, last)).alias("month")
    )
    assert_same_rows(
        months_df.select(month_start("month")),
        [(date(2023, 12, 1),), (date(2024, 1, 1),)],
    )
    assert spark.range(1).select(F.explode(index_range(last, first))).isEmpty()


@pytest.mark.parametrize("visitor", [0.1, 1e300, inf, -inf, nan])
def test_retracting_amount_restores_running_sum_exactly(spark, visitor):
    amounts_df = spark.range(1).select(
        F.posexplode(F.lit([0.7, visitor, visitor])).alias("step", "amount")
    )
    sign = F.when(F.col("step") == 2, -1).otherwise(1)
    parts = split_amount(F.col("amount"))
    total = combine_amount_parts(
        {
            name: F.sum(sign * part).over(Window.orderBy("step"))
            for name, part in parts.items()
        }
    )
    assert_same_rows(
        amounts_df.select("step", total), [(0, 0.7), (1, 0.7 + visitor), (2, 0.7)]
    )
