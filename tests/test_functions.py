"""Edge cases of the column rules and operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custlens.functions.dates import (SPREADSHEET_EPOCH, month_key, repair_mixed_date, shift_months,
                                      whole_months_between)
from custlens.functions.text import clean_item_name, is_ascii_digits, remove_spaces
from custlens.operators.profile import describe, equal_width_histogram, null_profile
from custlens.operators.reshape import dense_cells
from custlens.plans.cleansing import impute_prices, item_name_variant_counts, item_price_range, item_price_report


def test_clean_item_name_folds_case_and_both_spaces(spark):
    df = spark.createDataFrame([("商品a",), ("商 品A",), ("商品　A",), (" 商品A　",), (None,), ("商品Ａ",)], "s string")
    got = [r[0] for r in df.select(clean_item_name("s")).collect()]
    assert got[:4] == ["商品A"] * 4
    assert got[4] is None
    assert got[5] == "商品Ａ"  # full-width letters are not folded
    again = [r[0] for r in df.select(clean_item_name(clean_item_name("s"))).collect()]
    assert again == got


def test_remove_spaces_keeps_case_and_other_text(spark):
    df = spark.createDataFrame([("山田　太郎",), ("山田 太郎",), ("山田  太郎",), ("　山田太郎",), ("ab C",)], "s string")
    assert [r[0] for r in df.select(remove_spaces("s")).collect()] == ["山田太郎"] * 4 + ["abC"]


def test_ascii_digits_only(spark):
    df = spark.createDataFrame([("42782",), ("４２７８２",), ("2018/1/4",), ("",), (None,), ("42782\n",)], "s string")
    assert [r[0] for r in df.select(is_ascii_digits("s")).collect()] == [True, False, False, False, None, False]


def test_long_serials_are_judged_by_their_value(spark):
    df = spark.createDataFrame([("00043500",), ("2958463",), ("2958464",), ("99999999999999999999",), ("43500\n",)], "s string")
    assert [r[0] for r in df.select(repair_mixed_date("s")).collect()] == [
        dt.date(2019, 2, 6), dt.date(9999, 12, 31), None, None, None]


def test_repair_mixed_date(spark):
    df = spark.createDataFrame([("42782",), ("2018/1/4",), ("2018/01/04",), ("2018-1-4",), (None,),
                                ("2019/13/45",), ("abc",), ("2018/01-04",)], "s string")
    got = [r[0] for r in df.select(repair_mixed_date("s")).collect()]
    assert got == [dt.date(2017, 2, 18), dt.date(2018, 1, 4), dt.date(2018, 1, 4), dt.date(2018, 1, 4),
                   None, None, None, None]
    sheet = df.limit(1).select(repair_mixed_date("s", SPREADSHEET_EPOCH)).first()[0]
    assert sheet == dt.date(2017, 2, 16)


@pytest.mark.parametrize("start,end,months", [
    ("2019-01-30", "2019-02-28", 1), ("2019-01-31", "2019-04-30", 3), ("2019-01-15", "2019-04-01", 2),
    ("2019-04-15", "2019-04-01", 0), ("2019-02-28", "2018-12-29", -1), ("2019-03-31", "2019-03-31", 0),
    ("2015-05-01", "2019-04-30", 47), ("2019-01-31", "2019-02-27", 0)])
def test_whole_months_between(spark, start, end, months):
    df = spark.createDataFrame([(start, end)], "s string, e string")
    got = df.select(whole_months_between(F.to_date("s"), F.to_date("e"))).first()[0]
    assert got == months


def test_whole_months_matches_calendar_definition(spark):
    """Brute force over many month-end-rich pairs: largest m with start + m months <= end."""
    import calendar
    days = [dt.date(2018, 12, 1) + dt.timedelta(days=i) for i in range(0, 200, 3)] + \
        [dt.date(2019, m, calendar.monthrange(2019, m)[1]) for m in range(1, 13)]

    def add_months(d, m):
        y, mo = divmod(d.month - 1 + m, 12)
        y += d.year
        return dt.date(y, mo + 1, min(d.day, calendar.monthrange(y, mo + 1)[1]))

    def expected(s, e):
        if e >= s:
            m = 0
            while add_months(s, m + 1) <= e:
                m += 1
            return m
        k = 0
        while add_months(s, -(k + 1)) >= e:
            k += 1
        return -k
    pairs = [(s, e) for s in days[::4] for e in days[::5]]
    df = spark.createDataFrame(pairs, "s date, e date")
    got = df.select("s", "e", whole_months_between("s", "e").alias("m")).collect()
    assert all(r["m"] == expected(r["s"], r["e"]) for r in got)


def test_shift_months_clamps(spark):
    df = spark.createDataFrame([(dt.date(2019, 3, 31),), (dt.date(2019, 2, 28),)], "d date")
    assert [r[0] for r in df.select(shift_months("d", -1)).collect()] == [dt.date(2019, 2, 28), dt.date(2019, 1, 28)]
    assert df.select(month_key(shift_months("d", -1))).first()[0] == "201902"


def test_impute_prices_group_max_after_cleaning(spark):
    rows = [("2019-01-01 00:00:00", "a", 100, "x"), ("2019-01-01 00:00:00", "A", 120, "x"),
            ("2019-01-01 00:00:00", " a", None, "x"), ("2019-01-01 00:00:00", "B", None, "y"),
            ("2019-01-01 00:00:00", None, 5, "z"), ("2019-01-01 00:00:00", None, None, "z")]
    log = spark.createDataFrame(rows, "purchase_date string, item_name string, item_price bigint, customer_name string")
    got = sorted((r.item_name or "", -1 if r.item_price is None else r.item_price, r.price_imputed)
                 for r in impute_prices(log).collect())
    assert got == sorted([("A", 100, False), ("A", 120, False), ("A", 120, True), ("B", -1, False),
                          ("", 5, False), ("", -1, False)])
    rng = {r.item_name: (r.max_price, r.min_price) for r in item_price_range(impute_prices(log)).collect()}
    assert rng == {"A": (120, 100), "B": (None, None)}
    rep = {r.item_name: r.report for r in item_price_report(item_price_range(impute_prices(log))).collect()}
    assert rep["A"] == "Aの最大額：120の最小額：100" and rep["B"] == "Bの最大額：nanの最小額：nan"


def test_variant_counts_count_null_once(spark):
    log = spark.createDataFrame([("a",), ("A",), ("a ",), (None,), (None,)], "item_name string")
    r = item_name_variant_counts(log).first()
    assert (r.raw_names, r.clean_names) == (4, 2)


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v int")
    r = describe(df, ["v"]).first()
    assert r["count"] == 4 and r["mean"] == 4.0 and abs(r["std"] - 4.0824829) < 1e-6
    assert (r["q25"], r["q50"], r["q75"], r["min"], r["max"]) == (1.75, 2.5, 4.75, 1.0, 10.0)
    one = describe(spark.createDataFrame([(5,)], "v int"), ["v"]).first()
    assert one["std"] is None
    empty = describe(spark.createDataFrame([(None,)], "v int"), ["v"]).first()
    assert empty["count"] == 0 and empty["mean"] is None


def test_describe_approximate_quartiles_are_close_ranks(spark):
    n = 20_000
    df = spark.range(n).select(((F.col("id") * 7919) % n).cast("double").alias("v"))
    r = describe(df, ["v"], approximate=True).first()
    for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
        assert q == int(q) and abs(q - p * (n - 1)) <= n / 10_000 + 1
    exact = describe(df, ["v"]).first()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (exact["count"], exact["mean"], exact["min"], exact["max"])


def test_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([(0,), (1,), (5,), (9,), (10,)], "v int")
    got = [r.members for r in equal_width_histogram(df, "v").orderBy("bin").collect()]
    assert got == [1, 1, 0, 0, 0, 1, 0, 0, 0, 2]
    const = equal_width_histogram(spark.createDataFrame([(3,), (3,)], "v int"), "v").orderBy("bin").collect()
    assert sum(r.members for r in const) == 2 and const[0].lower == 2.5 and const[-1].upper == 3.5


def test_null_profile_types_and_counts(spark):
    df = spark.createDataFrame([(1, None, dt.date(2019, 1, 1)), (None, None, None)], "a bigint, b string, c date")
    got = {r.column_name: (r.data_type, r.null_count) for r in null_profile(df).collect()}
    assert got == {"a": ("bigint", 1), "b": ("string", 2), "c": ("date", 1)}


def test_dense_cells_fill_zero(spark):
    rows = spark.createDataFrame([("201901", "A", 2), ("201901", "A", 3), ("201901", "B", None), (None, "C", 4), ("201902", None, 5)],
                                 "m string, k string, n bigint")
    got = {name: sorted(tuple(r) for r in dense_cells(rows, "k", value, name, "m").collect())
           for name, value in (("rows", F.count(F.lit(1))), ("total", F.sum("n")))}
    assert got["rows"] == [("201901", "A", 2), ("201901", "B", 1), ("201901", "C", 0)] + [("201902", k, 0) for k in "ABC"]
    assert got["total"] == [("201901", "A", 5), ("201901", "B", 0), ("201901", "C", 0)] + [("201902", k, 0) for k in "ABC"]
    assert dense_cells(rows.where("false"), "k", F.sum("n"), "total", "m").count() == 0
