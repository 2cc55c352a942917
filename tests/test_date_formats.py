"""Tests for inferring each date column's format from its values."""

import pytest

from featurefuse import cli
from featurefuse.operators import date_formats
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["03/04/2024"], "MM/dd/yyyy"),
        (["03/04/2024", "17/03/2024"], "dd/MM/yyyy"),
        (["03/17/2024"] * 3 + ["17/03/2024", "18/03/2024"], "MM/dd/yyyy"),
        (
            ["\u3000 29.02.2024T23:59:59\n", "2023-02-29", "2024-01-01 24:00:00"],
            "dd.MM.yyyy",
        ),
        (["3/4/2024", "03/04/24", "0000-01-01", "03.17.2024", "", None], None),
    ],
)
def test_infers_format_that_parses_most_values(table, values, expected):
    df = table(
        "a_date string, note string", [(value, "2024-01-01") for value in values]
    )
    assert date_formats.infer_formats(df) == ({"a_date": expected} if expected else {})


def test_parses_whole_column_with_one_format(table):
    values = [
        "03/04/2024",
        "03/17/2024",
        "12/31/2023 08:00:00",
        "17/03/2024",
        "2024-01-01",
        None,
    ]
    df = table("id int, time string", [*enumerate(values)])
    calendar_df = date_formats.infer_calendar_features(df, "id")
    date_parts = [
        (2024, 3, 4, 0),
        (2024, 3, 17, 6),
        (2023, 12, 31, 6),
        *[(None,) * 4] * 3,
    ]
    assert_rows_equal(
        calendar_df,
        [(n, "time", "MM/dd/yyyy", *parts) for n, parts in enumerate(date_parts)],
    )
    assert date_formats.infer_calendar_features(table("id int", [(1,)]), "id").isEmpty()


def test_merge_infers_formats_only_when_enabled(spark, tmp_path):
    (tmp_path / "profiles.csv").write_text("id,birth_date\n1,17.03.1990\n")
    (tmp_path / "purchases.csv").write_text(
        "id,order_date\n1,03/17/2024\n1,04/05/2024\n"
    )
    command = "merge --profiles=~/profiles.csv --purchases=~/purchases.csv --out=~/out"
    args = command.replace("~", str(tmp_path)).split()
    assert cli.main(args) == 0
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "id",
        "birth_date",
        "order_date",
    ]
    assert cli.main([*args, "--date-format=infer"]) == 0
    merged_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(
        merged_df.select("birth_date_day", "order_date_month"),
        [(17.0, 3.0), (17.0, 4.0)],
    )
