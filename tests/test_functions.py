"""Cleaning, typing, date and key expressions on hand-made cells."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import (
    hash_key,
    missing_to_null,
    normalize_key_field,
    parse_mdy_date,
    to_decimal,
    to_whole,
)
from starloom.sources.landed import NoMatchingFiles, glob_regex, loadable_rows, matches_glob


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "c string")


def test_whole_numbers_round_half_away_from_zero(spark):
    vals = ["2.5", "25.0", "-2.5", "2147483647", "2147483648", "x", "", " 5", "1e3", "+7", "3.", ".5", None]
    got = [r[0] for r in one_col(spark, vals).select(to_whole("c", "int")).collect()]
    assert got == [3, 25, -3, 2147483647, None, None, None, None, None, 7, None, None, None]


def test_decimals_round_and_refuse_overflow(spark):
    vals = ["-1.005", "10.005", "1.0049999999", "99.995", "99.99", "5.947", "0.125"]
    df = one_col(spark, vals)
    money = [r[0] for r in df.select(to_decimal("c", 12, 2)).collect()]
    rating = [r[0] for r in df.select(to_decimal("c", 4, 2)).collect()]
    assert money == [Decimal("-1.01"), Decimal("10.01"), Decimal("1.00"), Decimal("100.00"),
                     Decimal("99.99"), Decimal("5.95"), Decimal("0.13")]
    assert rating[3] is None and rating[4] == Decimal("99.99")


def test_month_day_year_dates(spark):
    vals = ["1/5/2021", "01/05/2021", "2/30/2021", "1/5/21", "2021-01-05", "001/5/2021",
            "13/01/2020", "1/ 5/2021", "2/29/2020", "1/1/0000", "12/31/9999", None]
    got = [r[0] for r in one_col(spark, vals).select(parse_mdy_date("c")).collect()]
    assert got == [dt.date(2021, 1, 5), dt.date(2021, 1, 5), None, None, None, None, None, None,
                   dt.date(2020, 2, 29), None, dt.date(9999, 12, 31), None]


def test_missing_tokens_match_exactly(spark):
    vals = ["NA", " NA", "na", "", " ", "None", "null", "NULL", "nan", "#N/A", "01234", None]
    got = [r[0] for r in one_col(spark, vals).select(missing_to_null("c")).collect()]
    assert got == [None, " NA", "na", None, " ", None, None, None, None, None, "01234", None]


def test_key_fields_strip_unicode_whitespace_only_at_the_ends(spark):
    vals = ["\t Shop\u00a0 ", "\u3000Shop\u2009", "Sh op", None, "|a|"]
    got = [r[0] for r in one_col(spark, vals).select(normalize_key_field("c")).collect()]
    assert got == ["Shop", "Shop", "Sh op", "", "|a|"]


def test_hash_keys_match_known_values_and_shifted_pipes_collide(spark):
    df = spark.createDataFrame([("Shop", None, None), (" Shop ", "", None), ("a|", "b", ""), ("a", "|b", "")],
                               "x string, y string, z string")
    got = [r[0] for r in df.select(hash_key(["x", "y", "z"])).collect()]
    assert got[0] == got[1]
    assert got[2] == got[3]
    store = spark.createDataFrame([("Shop",)], "n string").select(
        hash_key([F.col("n")] + [F.lit(None)] * 6)).first()[0]
    assert store == "87132025e26c888dacf445344bdbe433"
    supplier = spark.createDataFrame([("Acme",)], "n string").select(
        hash_key([F.col("n")] + [F.lit(None)] * 3)).first()[0]
    assert supplier == "6dc900b7bea89cf10c4d7d2e0c25a3d0"


def test_file_glob(spark):
    names = ["MOCK_DATA (1).csv", "MOCK_DATA (10).csv", "MOCK_DATA.csv", "MOCK_DATA (1).csv.bak",
             "mock_data (1).csv", "MOCK_DATA ().csv", "XMOCK_DATA (1).csv"]
    got = [r[0] for r in one_col(spark, names).select(matches_glob("c")).collect()]
    assert got == [True, True, False, False, False, True, False]
    assert glob_regex("a*.csv") == "^a.*\\Q.\\Ecsv\\z"


def test_no_matching_file_is_an_error(spark):
    rows = spark.createDataFrame([("MOCK_DATA.csv", 1)], "source_file string, line_no bigint")
    with pytest.raises(NoMatchingFiles):
        loadable_rows(rows)
