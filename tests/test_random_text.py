"""Fuzz the text parsers against pure Python references, using thousands of synthetic corrupted values."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from lendmart.catalog import CLICKSTREAM
from lendmart.functions.csv_text import split_csv_line
from lendmart.functions.parsing import (
    duration_in_months,
    lenient_date,
    lenient_double,
    lenient_int,
)
from lendmart.operators.reshape import create_literal_df
from lendmart.sources.csv_files import read_source_csv
from tests.comparison import assert_same_rows

PADDING_CHARS = "".join(map(chr, range(0x21))) + "\x7f"
NOISE_CHARS = [
    *"0123456789-+._, \t\nTedf",
    "\x00",
    "\x1f",
    "\x7f",
    "\x85",
    "\xa0",
    "３",
]


def parse_date_reference(text):
    match = re.fullmatch(
        r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?",
        text.strip(PADDING_CHARS),
        re.ASCII | re.DOTALL,
    )
    try:
        return match and date(*(int(part or 1) for part in match.groups()))
    except ValueError:
        return None


def int32_or_none(number):
    return number if -(2**31) <= number < 2**31 else None


def parse_int_reference(text):
    match = re.fullmatch(r"([+-]?\d+)(\.\d*)?", text.strip(PADDING_CHARS), re.ASCII)
    return match and int32_or_none(int(match[1]))


def parse_double_reference(text):
    pattern = (
        r"([+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?)[df]?|(nan|[+-]?inf|[+-]?infinity)"
    )
    match = re.fullmatch(pattern, text.strip(PADDING_CHARS), re.ASCII | re.IGNORECASE)
    return match and float(match[1] or match[2])


def parse_months_reference(text):
    years, months = (
        re.search(rf"(\d+) {unit}", text, re.ASCII) for unit in ("Years", "Months")
    )
    return years and months and int32_or_none(int(years[1]) * 12 + int(months[1]))


def generate_corrupted_strings(originals, count=5000):
    """Return distinct strings made by applying up to three insertions, replacements or deletions to an original."""
    rng, texts = random.Random(0), set()
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice([*NOISE_CHARS, "", ""])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    return sorted(texts)


@pytest.mark.parametrize(
    "read, plain, originals",
    [
        (
            lenient_date,
            parse_date_reference,
            ["2024-02-29", "2023-6-5", "2023-12-31 10:00", "2023-06", "2023"],
        ),
        (lenient_int, parse_int_reference, ["7", "-28.9", "2147483647", "-2147483648"]),
        (
            lenient_double,
            parse_double_reference,
            ["640.25", "-1.2E+07", "2d", ".5", "NaN", "-Infinity", "inf"],
        ),
        (
            duration_in_months,
            parse_months_reference,
            ["12 Years and 4 Months", "178956970 Years, 7 Months"],
        ),
    ],
)
def test_parser_matches_python_reference(spark, read, plain, originals):
    texts = generate_corrupted_strings(originals)
    df = create_literal_df(spark, ([text] for text in texts), "raw string")
    assert_same_rows(
        df.select("raw", read("raw")), [(text, plain(text)) for text in texts]
    )


@pytest.fixture(scope="module")
def awkward_records():
    rng = random.Random(0)

    def generate_value():
        return "".join(
            rng.choices(
                ['"', "\\", ",", " ", "\t", "a", "#", "é", "\U0001f600"],
                k=rng.randrange(6),
            )
        )

    return [
        (str(i), generate_value() or None, generate_value() or None)
        for i in range(5000)
    ]


def test_csv_round_trip_preserves_special_characters(spark, awkward_records, tmp_path):
    writer = create_literal_df(
        spark, awkward_records, "customer_id string, snapshot_date string, note string"
    ).write
    writer.csv(
        f"{tmp_path}/csv",
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    assert_same_rows(
        read_source_csv(spark, f"{tmp_path}/csv", CLICKSTREAM), awkward_records
    )


def test_split_csv_line_handles_special_characters(spark, awkward_records):
    def format_field(value):
        needs_quotes = value and set(value) & set(',"')
        return (
            '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
            if needs_quotes
            else value or ""
        )

    df = create_literal_df(
        spark,
        ([",".join(map(format_field, record))] for record in awkward_records),
        "line string",
    )
    assert_same_rows(
        df.select([F.get(split_csv_line("line"), index) for index in range(3)]),
        awkward_records,
    )
