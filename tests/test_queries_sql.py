"""Every job that SQL can state is compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from custlens.plans import baskets, churn, cleansing, customers, enrolment, forecast, history, membership, sales
from tests.conftest import data_root, duck_views, normalise

CASES = [
    (sales, "monthly_item_sales"), (sales, "order_lines_enriched"), (sales, "monthly_revenue"),
    (sales, "item_month_sales_pivot"), (sales, "item_revenue_trend"), (sales, "sales_reconciliation"),
    (sales, "order_price_mismatches"), (sales, "shard_union_audit"), (sales, "payment_date_range"),
    (sales, "enriched_lines_describe"), (sales, "order_lines_quality_audit"), (sales, "monthly_area_revenue"),
    (sales, "order_preview"),
    (cleansing, "purchase_log_cleanse"), (cleansing, "csv_export_roundtrip"), (cleansing, "customer_ledger_cleanse"),
    (cleansing, "item_name_normalization"), (cleansing, "item_name_variant_counts"),
    (cleansing, "purchase_price_imputation"), (cleansing, "item_price_range"), (cleansing, "item_price_report"),
    (cleansing, "purchase_log_null_flags"), (cleansing, "registration_serial_audit"),
    (cleansing, "registration_month_counts"), (cleansing, "raw_month_item_counts"),
    (cleansing, "raw_month_item_revenue"), (cleansing, "clean_month_item_counts"),
    (cleansing, "clean_month_item_revenue"), (cleansing, "month_customer_purchase_counts"),
    (cleansing, "month_area_purchase_counts"), (cleansing, "dormant_ledger_customers"),
    (cleansing, "ledger_customer_purchases"), (cleansing, "customer_first_purchase_month"),
    (membership, "member_profile"), (membership, "monthly_visit_counts"), (membership, "routine_flag"),
    (membership, "member_usage_stats"), (membership, "membership_tenure"), (membership, "member_attribute_counts"),
    (membership, "new_member_count"), (membership, "active_member_attribute_counts"),
    (membership, "member_profile_null_profile"), (membership, "member_profile_describe"),
    (membership, "leaver_stayer_describe"), (membership, "tenure_histogram"),
    (membership, "monthly_membership_movement"), (membership, "visit_log_quality_audit"),
    (membership, "churn_rate_by_attribute"),
    (forecast, "visit_lag_features"), (forecast, "visit_forecast_training_set"),
    (churn, "previous_month_visits"), (churn, "leaver_exit_months"),
    (history, "member_month_history"), (history, "joining_cohort_retention"), (baskets, "items_bought_together"),
    (history, "overdue_members"), (customers, "shop_customer_value"), (enrolment, "monthly_fee_revenue"),
    (enrolment, "membership_survival"), (cleansing, "purchase_name_audit"),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def cons():
    return {f: duck_views(os.path.join(data_root(), f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, cons, folder, mod, name):
    tables = os.path.join(data_root(), folder)
    got = getattr(mod, f"run_{name}")(spark, tables).toPandas()
    exp = cons[folder].execute(getattr(mod, f"{name.upper()}_SQL")).df()
    assert sorted(got.columns) == sorted(exp.columns)
    assert normalise(got) == normalise(exp[list(got.columns)])


@pytest.mark.parametrize("folder", FOLDERS)
def test_visit_quarantine_holds_each_failing_row_once(spark, cons, folder, tmp_path):
    tables = os.path.join(data_root(), folder)
    from custlens.sources.tables import read_table
    membership.visit_log_audit(read_table(spark, tables, "gym_visits"), read_table(spark, tables, "gym_members"),
                               str(tmp_path / "quarantine"))
    got = spark.read.parquet(str(tmp_path / "quarantine"))
    exp = cons[folder].execute("""
        WITH d AS (SELECT DISTINCT * FROM gym_visits)
        SELECT COUNT(*) FROM d LEFT JOIN gym_members m ON d.customer_id = m.customer_id
        WHERE d.customer_id IS NULL OR m.customer_id IS NULL
           OR d.usedate < m.start_date OR (m.end_date IS NOT NULL AND d.usedate > m.end_date)""").fetchall()[0][0]
    assert got.count() == exp
    assert got.select("log_id", "customer_id", "usedate", "recorded_at").distinct().count() == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_line_quarantine_holds_each_failing_line_once(spark, cons, folder, tmp_path):
    tables = os.path.join(data_root(), folder)
    sales.order_lines_audit(*sales.load_sales(spark, tables), str(tmp_path / "quarantine"))
    got = spark.read.parquet(str(tmp_path / "quarantine"))
    exp = cons[folder].execute("""
        WITH l AS (SELECT DISTINCT * FROM shop_order_lines)
        SELECT COUNT(*) FROM l WHERE quantity IS NULL
           OR item_id NOT IN (SELECT item_id FROM shop_products)
           OR transaction_id NOT IN (SELECT transaction_id FROM shop_orders)""").fetchall()[0][0]
    assert got.count() == exp
    assert got.select("detail_id", "transaction_id", "item_id", "quantity", "source_file").distinct().count() == exp


def test_order_preview_skips_crowding_copies(spark):
    # Made-up headers: the smallest id is repeated many times, so copies fill the first top-k.
    rows = [("T000", 1)] * 200 + [(f"T{i:03d}", i) for i in range(1, 10)] + [("T005", 5)] * 3
    df = spark.createDataFrame(rows, "transaction_id string, price bigint").repartition(3)
    want = [(f"T{i:03d}", i) for i in range(5)]
    want[0] = ("T000", 1)
    assert [tuple(r) for r in sales.order_preview(df).collect()] == want
    assert [tuple(r) for r in sales.order_preview(df, n=20).collect()] == sorted(set(map(tuple, want + [(f"T{i:03d}", i) for i in range(5, 10)])))


@pytest.mark.parametrize("folder", FOLDERS)
def test_sorted_purchases_follow_names_with_every_row_once(spark, cons, folder):
    got = cleansing.run_purchase_log_sorted_by_item(spark, os.path.join(data_root(), folder)).toPandas()
    exp = cons[folder].execute(cleansing.PURCHASE_PRICE_IMPUTATION_SQL).df()
    n = len(exp)
    assert sorted(got.position.tolist()) == list(range(1, n + 1))
    got = got.sort_values("position")
    names = [x for x in exp.item_name.tolist() if x is not None]
    want = sorted(names) + [None] * (n - len(names))  # code-point order, missing names last
    assert [None if x is None else x for x in got.item_name.tolist()] == want
    cols = ["item_name", "item_price", "purchase_date", "customer_name"]
    assert normalise(got[cols]) == normalise(exp[cols])


@pytest.mark.parametrize("folder", FOLDERS)
def test_churn_training_rows(spark, cons, folder):
    from custlens.plans.membership import tenure_sql
    got = churn.run_churn_training_set(spark, os.path.join(data_root(), folder)).toPandas()
    con = cons[folder]
    assert got.customer_id.is_unique and got.count_1.notna().all()
    # Leaver rows are fixed: the notice-month row of each leaver, with profile attributes and tenure.
    leavers = con.execute(f"""
        WITH p AS ({churn.PREVIOUS_MONTH_VISITS_SQL}), e AS ({churn.LEAVER_EXIT_MONTHS_SQL}),
             prof AS ({membership.MEMBER_PROFILE_SQL})
        SELECT p.customer_id, p.month, prof.is_deleted, p.count_1, prof.routine_flg,
               {tenure_sql('prof.start_date', "CAST(strptime(p.month, '%Y%m') AS DATE)")} AS period,
               prof.campaign_name, prof.class_name, prof.gender
        FROM p JOIN e ON p.customer_id = e.customer_id AND p.month = e.exit_month
        JOIN prof ON prof.customer_id = p.customer_id
        WHERE p.count_1 IS NOT NULL""").df()
    cols = list(leavers.columns)
    assert normalise(got[got.is_deleted == 1][cols]) == normalise(leavers[cols])
    # Stayer rows follow the draw: each is an active month of a stayer, with its own count_1 and tenure.
    prev = con.execute(f"""
        WITH p AS ({churn.PREVIOUS_MONTH_VISITS_SQL}), prof AS ({membership.MEMBER_PROFILE_SQL})
        SELECT p.customer_id, p.month, p.count_1,
               {tenure_sql('prof.start_date', "CAST(strptime(p.month, '%Y%m') AS DATE)")} AS period
        FROM p JOIN prof ON prof.customer_id = p.customer_id WHERE prof.is_deleted = 0""").df()
    allowed = {(r.customer_id, r.month): (r.count_1, r.period) for r in prev.itertuples()}
    stayers = got[got.is_deleted == 0]
    assert len(stayers) > 0
    for r in stayers.itertuples():
        c1, period = allowed[(r.customer_id, r.month)]
        assert (r.count_1, r.period) == (c1, period)
