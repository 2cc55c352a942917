"""Tests for column expressions on edge-case values."""

import csv
import io
import random
from datetime import date

from pyspark.sql import functions as F

from featurefuse.functions import dates, paths, scores, text
from tests.comparison import assert_rows_equal

NAN = float("nan")


def assert_expression_results(table, expression, cases):
    df = table("value string", [(value,) for value in cases])
    assert_rows_equal(df.select("value", expression(F.col("value"))), cases.items())


def test_normalize_id_extracts_first_digit_sequence(table):
    cases = {
        "A178": "178",
        " b00178 ": "178",
        "A12B34": "12",
        "A000-12": "0",
        "A1002": "1002",
        "-5": "5",
        "": "0",
        " Guest ": " Guest ",
        "٤٢": "٤٢",
        "0" * 30 + "9" * 30: "9" * 30,
        None: None,
    }
    assert_expression_results(table, text.normalize_id, cases)
    assert_expression_results(
        table, lambda value: text.normalize_id(text.normalize_id(value)), cases
    )


def test_clean_text_trims_only_surrounding_whitespace(table):
    cases = {
        "\t a  b\n": "a  b",
        "\u3000星\xa0": "星",
        " \u2003 ": "unknown",
        "": "unknown",
        "\u200bx": "\u200bx",
        None: None,
    }
    assert_expression_results(table, lambda _: text.clean_text("value"), cases)


def test_parse_date_accepts_only_valid_iso_dates_by_default(table):
    leap_day = date(2024, 2, 29)
    valid_dates = [
        "2024-02-29",
        "\xa02024-02-29\n",
        "2024-02-29 23:59:59",
        "2024-02-29T00:00:00",
    ]
    invalid_dates = [
        "2023-02-29",
        "2024",
        "2024-2-9",
        "29/02/2024",
        "2024-02-29 24:00:00",
        "0000-01-01",
        "",
        None,
    ]
    assert_expression_results(
        table,
        dates.parse_date,
        dict.fromkeys(valid_dates, leap_day) | dict.fromkeys(invalid_dates),
    )
    assert_expression_results(
        table,
        lambda value: dates.parse_date(value, ["dd/MM/yyyy"]),
        {"29/02/2024": leap_day},
    )
    assert_expression_results(
        table,
        dates.parse_year_month,
        {"2024-02-29": "2024-02", "0999-01-01": "0999-01", "soon": None},
    )


def test_extracts_extension_and_parent_folder(table):
    assert_expression_results(
        table,
        paths.extension,
        {"a/b.PNG": "png", "a/b.png.bak": "bak", "a.png/png": None},
    )
    assert_expression_results(
        table, paths.parent_folder, {"x/Y z/a.png": "Y z", "y/a.png": "y", "a.png": ""}
    )


def test_top_prediction_skips_invalid_entries_and_breaks_ties_by_label(table):
    score_lists = [
        [("b", 0.5), ("a", 0.5)],
        [(None, 0.9), ("a", NAN), ("c", None), None, ("b", 0.1)],
        [("a", 0.2), ("a", 0.3)],
        [],
        None,
    ]
    df = table(
        "id int, s array<struct<label: string, p: double>>",
        list(enumerate(score_lists)),
    )
    top = scores.top_prediction("s")
    p_true = scores.label_probability("s", "truth")
    assert_rows_equal(
        df.withColumn("truth", F.lit("a")).select("id", top["label"], top["p"], p_true),
        [(0, "a", 0.5, 0.5), (1, "b", 0.1, None), (2, "a", 0.3, 0.3)]
        + [(row_id, None, None, None) for row_id in (3, 4)],
    )
