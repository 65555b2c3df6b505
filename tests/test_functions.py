"""Table-driven tests for the column expressions."""

import datetime as dt
import itertools
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, add_row_ids, make_order, collect_sorted_rows
from tillbook.functions import dates, numbers, sales, text
from tillbook.plans.lines import sales_lines
from tillbook.rules import SalesRules
from tillbook.sources.schemas import EXPORT_SCHEMA


def apply_column_function(spark, function, values):
    df = make_df(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", function(col("value"))).collect())


def classify_rows(spark, rows, *columns):
    lines_df = sales_lines(make_df(spark, add_row_ids(rows), EXPORT_SCHEMA))
    return [row[1:] for row in collect_sorted_rows(lines_df, "row_id", *columns)]


def parse_reference_number(value):
    cleaned = value.replace("'", "").strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned):
        return Decimal(cleaned) if Decimal(cleaned).copy_abs() < 10**9 else None
    return None


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.usefixtures("any_ansi_mode")
def test_number_parsing_matches_python_decimal(spark):
    rng = random.Random(0)
    values = [
        "".join(rng.choices("0123456789995.'-+e ", k=rng.randrange(8)))
        for _ in range(3000)
    ]
    values += [
        "999999999.9995",
        "999999999.99999999999",
        "-1000000000",
        "9.99e8",
        "1e9",
        "95e8",
    ]
    values += [
        "0.0005",
        "-0.0005",
        "0.00049999999999999999999",
        "1e-999999999",
        "0e999",
        "5e-4",
    ]
    values += [
        "0000000000012.5",
        "1d",
        "1f",
        "NaN",
        "Infinity",
        "0x10",
        "٣",
        "1\n",
        "\t1",
        "1,5",
    ]
    amounts = apply_column_function(spark, numbers.read_amount, values)
    integers = apply_column_function(spark, numbers.read_whole_number, values)
    for value in values:
        expected = parse_reference_number(value)
        if expected is None:
            assert (amounts[value], integers[value]) == (None, None), value
        else:
            assert amounts[value] == expected.quantize(
                Decimal("0.001"), ROUND_HALF_UP
            ), value
            assert integers[value] == int(expected), value


def test_cell_number_parsing_rejects_non_finite_values_and_apostrophes(spark):
    expected = {" 240 ": 240.0, "2.4e+02": 240.0, "1e12": 1e12, "0.00001": 0.00001}
    expected |= dict.fromkeys(["12'000", "240d", "tbd", "", "1e999", "NaN", None])
    assert apply_column_function(spark, numbers.read_cell_number, expected) == expected


@pytest.mark.usefixtures("any_ansi_mode")
def test_parses_only_valid_iso_dates_and_timestamps(spark):
    days = {"2020-02-29": dt.date(2020, 2, 29), "2021-07-091": dt.date(2021, 7, 9)}
    days |= dict.fromkeys(
        ["2021-02-29", "2021-7-9", "09/07/2021", " 2021-07-09", "0000-01-01", ""]
    )
    assert apply_column_function(spark, dates.leading_date, days) == days
    timestamps = {"2021-03-28 02:30:00": dt.datetime(2021, 3, 28, 2, 30)}
    timestamps |= dict.fromkeys(
        ["2021-07-09", "2021-07-09 24:00:00", "2021-07-09 10:00:00 "]
    )
    assert apply_column_function(spark, dates.whole_timestamp, timestamps) == timestamps


def test_month_parsing_requires_exact_month_and_year_format(spark):
    cases = [
        ("FEB", "2020", "2020-02"),
        ("DEC", "9999", "9999-12"),
        ("Jul", "2021", None),
    ]
    cases += [("SEPT", "2021", None), ("JAN", "21", None), ("JAN", "0021", None)]
    cases += [(None, "2021", None), ("JAN", None, None)]
    df = make_df(spark, cases, "month string, year string, expected string")
    month_key = dates.month_key(dates.parse_month_start(col("month"), col("year")))
    assert df.filter(~month_key.eqNullSafe(col("expected"))).isEmpty()


def test_classifies_payment_types_and_channels(spark):
    cases = [
        ("Cash Drawer", "Food", "Cash", "product"),
        ("Card or Cash", "Food", "Cash", "product"),
        ("Credit Note", "Food", "Credit|Note", "product"),
        ("Credit Card", "Food", "Credit", "app"),
        ("Cash Note", "Food", "Cash|Note", "app"),
        ("Instant Card Link", "Food", "Card|Insta", "app"),
        ("Insta Talabat Credit Note", "Food", "Credit|Talabat", "app"),
        ("Jebly", "Food", "Jebly", "app"),
        ("cash", "Food", "", "app"),
        ("Talabat Credit", "Grooming Service", "Credit|Talabat", "grooming"),
        ("Card Terminal", "All / Grooming Service", "Card", "product"),
    ]
    rows = [
        make_order("o", journal=journal, product_category=category)
        for journal, category, *_ in cases
    ]
    assert classify_rows(spark, rows, "payment_type", "channel") == [
        case[2:] for case in cases
    ]


def test_payment_keywords_are_configurable(spark):
    rules = SalesRules(payment_bases=["Wire", "Cash"], payment_subtypes=[])
    expected = {"Cash by Wire": "Wire", "Talabat Cash": "Cash", "Card": ""}
    assert (
        apply_column_function(
            spark, lambda journal: sales.parse_payment_type(journal, rules), expected
        )
        == expected
    )


def test_adjustments_preserve_sign_and_precision(spark):
    max_value = "999999999"
    # Inputs: price, quantity, discount %, fixed discount, name, category. Expected: loyalty, discount, refunds.
    cases = [
        ("10", "2", "10", "1", "Item", "Food", "0", "3", "0"),
        ("-3", "1", "0", "0", "Loyalty Reward", "Discount", "3", "0", "0"),
        ("-3", "1", "0", "0", "Loyalty Reward", "Food", "0", "3", "0"),
        ("-3", "1", "0", "0", "loyalty reward", "Discount", "0", "3", "0"),
        ("-3", "-1", "0", "0", "Loyalty Reward", "Discount", "-3", "0", "0"),
        ("-2", "-1", "0", "0", "Promo", "Discount", "0", "-2", "0"),
        ("-2", "1", "50", "0", "Promo", "Discount", "0", "1", "0"),
        ("10", "-1", "10", "0", "Item", "Food", "0", "-1", "10"),
        ("10", "-0.5", "0", "0", "Item", "Food", "0", "0", "0"),
        ("4", "2.5", "10", "0", "Item", "Food", "0", "0.8", "0"),
        ("0.001", "1", "0.001", "0", "Item", "Food", "0", "0.00000001", "0"),
        (
            max_value,
            max_value,
            max_value,
            "0",
            "Item",
            "Food",
            "0",
            "9999999970000000029999999.99",
            "0",
        ),
    ]
    columns = "unit_price quantity discount_pct discount_fixed product_name product_category".split()
    rows = [make_order("o", **dict(zip(columns, case))) for case in cases]
    expected = [tuple(map(Decimal, case[6:])) for case in cases]
    assert classify_rows(spark, rows, "loyalty", "discount", "refunds") == expected


def test_name_keys_ignore_case_accents_and_spacing(spark):
    names = [
        "Élara  Vik ",
        "ELARA VIK",
        "elara\tvik",
        "E\N{COMBINING ACUTE ACCENT}lara\xa0Vik",
    ]
    assert set(apply_column_function(spark, text.name_key, names).values()) == {
        "elara vik"
    }


def test_typo_keys_overlap_iff_edit_distance_is_at_most_one(spark):
    def generate_single_edits(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            a + letter + b[skip:]
            for a, b in splits
            for letter in "abc"
            for skip in (0, 1)
        }
        return (
            edits
            | {a + b[1:] for a, b in splits}
            | {a + b[:2][::-1] + b[2:] for a, b in splits}
        )

    words = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product("abc", repeat=size)
    ]
    keys = apply_column_function(spark, text.typo_keys, words)
    for left, right in itertools.combinations(words, 2):
        assert bool(set(keys[left]) & set(keys[right])) == (
            right in generate_single_edits(left)
        ), (left, right)
