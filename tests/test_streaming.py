"""Streaming jobs equal their batch versions, for shuffled arrival, copies and restarts."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from pathlib import Path

import pytest

from custlens.plans.membership import member_profile, monthly_visit_counts, routine_flag
from custlens.plans.sales import monthly_item_sales
from custlens.sources.tables import SCHEMAS
from custlens.sources.upsert import compact, read_latest, read_sums
from custlens.streaming.purchases import stream_clean_item_counts
from custlens.streaming.sales import stream_monthly_item_sales
from custlens.streaming.visits import (ingest_visits, stream_member_profile, stream_monthly_counts,
                                       stream_routine_flags)


def _visits():
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        day = dt.date(2018, 4, 1) + dt.timedelta(days=rnd.randrange(200))
        cust = None if i % 37 == 0 else f"GM{rnd.randrange(12):012d}"
        rec = dt.datetime.combine(day, dt.time(9)) + dt.timedelta(days=rnd.choice([0, 0, 0, 3, 44]))
        rows.append((f"L{i:012d}", cust, day, rec))
    rows += [rows[5], rows[17], rows[17], rows[250]]  # re-sent copies
    rnd.shuffle(rows)  # arrival order unrelated to visit dates
    return rows


def _write_chunks(spark, rows, schema, folder, parts):
    step = (len(rows) + parts - 1) // parts
    for k in range(parts):
        spark.createDataFrame(rows[k * step:(k + 1) * step], schema).coalesce(1).write.mode("append").parquet(folder)


def _compacted(spark, table, key, like):
    """Rows of the table after compaction, in the columns of ``like``."""
    target = f"{tempfile.mkdtemp(prefix='run-')}/compacted"
    compact(spark, table, key, target)
    return sorted(map(repr, read_latest(spark, target, key, like.columns).collect()))


def test_monthly_counts_with_bounded_state(spark):
    rows = sorted(_visits(), key=lambda r: r[3])  # in the order in which they reached the log
    work = tempfile.mkdtemp(prefix="run-")
    _write_chunks(spark, rows, SCHEMAS["gym_visits"], f"{work}/src", 5)
    run = lambda: stream_monthly_counts(spark, f"{work}/src", f"{work}/m", f"{work}/ck", max_files_per_trigger=1)
    assert sorted(map(tuple, run().collect())) == sorted(
        map(tuple, monthly_visit_counts(spark.createDataFrame(rows, SCHEMAS["gym_visits"])).collect()))
    late = ("L9", "GM000000000001", dt.date(2018, 4, 1), dt.datetime(2019, 1, 1))
    _write_chunks(spark, [late], SCHEMAS["gym_visits"], f"{work}/src", 1)
    with pytest.raises(RuntimeError, match="1 rows came later"):
        run()
    with pytest.raises(RuntimeError, match="build the table anew"):
        run()


def test_a_run_has_no_batch_without_rows(spark):
    work = tempfile.mkdtemp(prefix="run-")
    for month in (1, 9):  # so far apart that the second file lets the state of the first go
        _write_chunks(spark, [(f"L{month}", "GM000000000001", dt.date(2018, month, 1), dt.datetime(2018, month, 1))],
                      SCHEMAS["gym_visits"], f"{work}/src", 1)
        got = stream_monthly_counts(spark, f"{work}/src", f"{work}/m", f"{work}/ck")
    assert sorted(map(tuple, got.collect())) == [("201801", "GM000000000001", 1), ("201809", "GM000000000001", 1)]
    assert sorted(p.name for p in Path(f"{work}/ck/commits").iterdir() if p.name.isdigit()) == ["0", "1"]


def test_late_rows_are_reported_from_any_batch(spark):
    def day(i, d):
        return (f"L{i}", "GM000000000001", d, dt.datetime(2019, 1, 1))

    work = tempfile.mkdtemp(prefix="run-")
    # The fourth batch holds the late row; its report is gone when the stream ends.
    days = [dt.date(2019, 1, 1), dt.date(2019, 1, 2), dt.date(2019, 1, 3), dt.date(2018, 1, 1), *(dt.date(2019, 2, i) for i in range(1, 5))]
    for row in map(day, range(8), days):
        _write_chunks(spark, [row], SCHEMAS["gym_visits"], f"{work}/src", 1)
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(kept)
    spark.conf.set(kept, 2)
    try:
        with pytest.raises(RuntimeError, match="1 rows came later"):
            stream_monthly_counts(spark, f"{work}/src", f"{work}/m", f"{work}/ck", max_files_per_trigger=1)
    finally:
        spark.conf.set(kept, before)


def test_visit_streams_match_batch_after_restart(spark):
    rows = _visits()
    schema = SCHEMAS["gym_visits"]
    work = tempfile.mkdtemp(prefix="run-")
    src = f"{work}/src"
    batch = spark.createDataFrame(rows, schema)
    _write_chunks(spark, rows[:200], schema, src, 3)
    stream_monthly_counts(spark, src, f"{work}/m", f"{work}/ck_m", lateness_days=None, max_files_per_trigger=1)
    ingest_visits(spark, src, f"{work}/v", f"{work}/ck_v")
    _write_chunks(spark, rows[200:], schema, src, 3)
    counts = stream_monthly_counts(spark, src, f"{work}/m", f"{work}/ck_m", lateness_days=None, max_files_per_trigger=1)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, monthly_visit_counts(batch).collect()))
    visits = ingest_visits(spark, src, f"{work}/v", f"{work}/ck_v")
    assert visits.count() == batch.select("log_id").distinct().count() == visits.select("log_id").distinct().count()
    flags = stream_routine_flags(spark, src, f"{work}/f", f"{work}/ck_f", threshold=2, max_files_per_trigger=1)
    assert sorted(map(tuple, flags.collect())) == sorted(map(tuple, routine_flag(batch, 2).collect()))
    assert _compacted(spark, f"{work}/f", ["customer_id"], flags) == sorted(map(repr, flags.collect()))


def test_member_profile_stream_matches_batch(spark):
    rows = _visits()
    work = tempfile.mkdtemp(prefix="run-")
    _write_chunks(spark, rows, SCHEMAS["gym_visits"], f"{work}/src", 4)
    members = spark.createDataFrame(
        [(f"GM{i:012d}", f"n{i}", "K1" if i % 2 else "K9", "F", dt.date(2017, 1, 1), None, "P1", 0) for i in range(14)],
        SCHEMAS["gym_members"])
    classes = spark.createDataFrame([("K1", "終日", 100)], SCHEMAS["gym_classes"])
    campaigns = spark.createDataFrame([("P1", "標準")], SCHEMAS["gym_campaigns"])
    got = stream_member_profile(spark, f"{work}/src", members, classes, campaigns, f"{work}/p", f"{work}/ck", max_files_per_trigger=1)
    exp = member_profile(members, classes, campaigns, spark.createDataFrame(rows, SCHEMAS["gym_visits"]))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, exp.collect()))
    assert _compacted(spark, f"{work}/p/profile", ["customer_id"], got) == sorted(map(repr, got.collect()))


def test_member_profile_stream_keeps_only_seen_visits_as_state(spark):
    rows = _visits()
    work = tempfile.mkdtemp(prefix="run-")
    members = spark.createDataFrame(
        [(f"GM{i:012d}", f"n{i}", "K1", "F", dt.date(2017, 1, 1), None, "P1", 0) for i in range(14)], SCHEMAS["gym_members"])
    classes = spark.createDataFrame([("K1", "終日", 100)], SCHEMAS["gym_classes"])
    campaigns = spark.createDataFrame([("P1", "標準")], SCHEMAS["gym_campaigns"])

    def run(table):
        return stream_member_profile(spark, f"{work}/src", members, classes, campaigns, table, f"{work}/ck",
                                     threshold=2, max_files_per_trigger=1)

    _write_chunks(spark, rows[:200], SCHEMAS["gym_visits"], f"{work}/src", 2)
    run(f"{work}/p")
    assert [p.name for p in Path(f"{work}/ck/state").iterdir()] == ["0"]  # one store: no running counts beside it
    compact(spark, f"{work}/p/added", ["month", "customer_id", "weekday"], f"{work}/p2/added", read_sums)
    compact(spark, f"{work}/p/profile", ["customer_id"], f"{work}/p2/profile")
    _write_chunks(spark, rows[200:] + rows[:20], SCHEMAS["gym_visits"], f"{work}/src", 2)  # some come again after the restart
    exp = member_profile(members, classes, campaigns, spark.createDataFrame(rows, SCHEMAS["gym_visits"]), threshold=2)
    assert sorted(map(repr, run(f"{work}/p2").collect())) == sorted(map(repr, exp.collect()))


def test_sales_stream_lines_before_headers(spark):
    ts = dt.datetime(2019, 2, 3, 4, 5, 6)
    heads = [("T1", 100, ts, "C1", "s1"), ("T2", 50, ts.replace(month=3), None, "s1"), ("T1", 100, ts, "C1", "s1")]
    lines = [(1, "T1", "I1", 2, "d1"), (2, "T2", "I2", None, "d1"), (3, "T9", "I1", 1, "d1"),
             (4, "T1", "IX", 1, "d1"), (1, "T1", "I1", 2, "d1"), (5, "T2", "I1", 3, "d2")]
    products = spark.createDataFrame([("I1", "pc", 10), ("I2", "mouse", 5)], SCHEMAS["shop_products"])
    work = tempfile.mkdtemp(prefix="run-")
    _write_chunks(spark, lines[:4], SCHEMAS["shop_order_lines"], f"{work}/l", 2)
    _write_chunks(spark, heads[:1], SCHEMAS["shop_orders"], f"{work}/o", 1)
    stream_monthly_item_sales(spark, f"{work}/o", f"{work}/l", products, f"{work}/t", f"{work}/ck",
                                    max_files_per_trigger=1)
    _write_chunks(spark, heads[1:], SCHEMAS["shop_orders"], f"{work}/o", 1)
    _write_chunks(spark, lines[4:], SCHEMAS["shop_order_lines"], f"{work}/l", 1)
    got = stream_monthly_item_sales(spark, f"{work}/o", f"{work}/l", products, f"{work}/t", f"{work}/ck",
                                    max_files_per_trigger=1)
    exp = monthly_item_sales(spark.createDataFrame(heads, SCHEMAS["shop_orders"]),
                             spark.createDataFrame(lines, SCHEMAS["shop_order_lines"]), products)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))
    assert ("201903", "mouse", 0, 0) in [tuple(r) for r in got.collect()]
    assert _compacted(spark, f"{work}/t", ["payment_month", "item_name"], got) == sorted(map(repr, got.collect()))


def test_clean_item_counts_stream(spark):
    rows = [("2019-01-01 10:00:00", "商材a", None, "x"), ("2019-01-02 10:00:00", "商材 A", 1, "x"),
            ("2019-02-01 10:00:00", "商材A", 1, None), ("2019-02-01 10:00:00", "商材A", 1, None)]
    work = tempfile.mkdtemp(prefix="run-")
    _write_chunks(spark, rows, SCHEMAS["purchase_log"], f"{work}/src", 2)
    got = stream_clean_item_counts(spark, f"{work}/src", f"{work}/t", f"{work}/ck")
    assert sorted(map(tuple, got.collect())) == [("201901", "商材A", 2), ("201902", "商材A", 2)]


def test_monthly_stream_continues_on_a_compacted_table(spark):
    rows = _visits()
    schema = SCHEMAS["gym_visits"]
    work = tempfile.mkdtemp(prefix="run-")
    src = f"{work}/src"
    _write_chunks(spark, rows[:200], schema, src, 3)
    stream_monthly_counts(spark, src, f"{work}/m", f"{work}/ck", lateness_days=None)
    compact(spark, f"{work}/m", ["month", "customer_id"], f"{work}/m2")
    _write_chunks(spark, rows[200:], schema, src, 3)
    counts = stream_monthly_counts(spark, src, f"{work}/m2", f"{work}/ck", lateness_days=None)
    batch = spark.createDataFrame(rows, schema)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, monthly_visit_counts(batch).collect()))


def test_state_is_kept_on_disk_whatever_the_session_uses(spark):
    work = tempfile.mkdtemp(prefix="run-")
    store = "spark.sql.streaming.stateStore.providerClass"
    before, in_memory = spark.conf.get(store), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    _write_chunks(spark, [("T1", 100, dt.datetime(2019, 2, 3), "C1", "s1")], SCHEMAS["shop_orders"], f"{work}/o", 1)
    _write_chunks(spark, [(1, "T1", "I1", 2, "d1")], SCHEMAS["shop_order_lines"], f"{work}/l", 1)
    products = spark.createDataFrame([("I1", "pc", 10)], SCHEMAS["shop_products"])
    spark.conf.set(store, in_memory)
    try:
        got = stream_monthly_item_sales(spark, f"{work}/o", f"{work}/l", products, f"{work}/t", f"{work}/ck")
        assert spark.conf.get(store) == in_memory
    finally:
        spark.conf.set(store, before)
    assert [tuple(r) for r in got.collect()] == [("201902", "pc", 20, 2)]
    state = list(Path(f"{work}/ck/state").rglob("*"))
    assert any(p.suffix == ".zip" for p in state) and not any(p.suffix == ".delta" for p in state)
