"""Jobs that build on each other: results stay readable, and models score as they were saved."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel

from custlens.plans import churn, forecast, segments
from custlens.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


def test_a_later_churn_job_leaves_earlier_results_readable(spark, tables):
    balanced = churn.run_churn_class_balance(spark, tables)
    churn.run_churn_tree_model(spark, tables)
    counts = {r.is_deleted: r["count"] for r in balanced.groupBy("is_deleted").count().collect()}
    assert counts[0] == counts[1] > 0


def test_churn_scores_are_those_of_the_saved_tree(spark, tables, tmp_path):
    churn.run_churn_tree_model(spark, tables, str(tmp_path))
    model, features, _levels = churn.load_tree(spark, str(tmp_path))
    scores = churn.run_churn_scoring(spark, tables, str(tmp_path)).toPandas()
    assert features[:3] == ["count_1", "routine_flg", "period"] and model.getMaxDepth() == 5
    assert scores.customer_id.is_unique and scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()

    # Each member's features put together from the input tables, in the saved order.
    visits = read_table(spark, tables, "gym_visits").distinct().toPandas().dropna(subset="customer_id")
    visits["day"] = pd.to_datetime(visits.usedate)
    visits["month"] = visits.day.dt.strftime("%Y%m")
    last = visits[visits.month == visits.month.max()].groupby("customer_id").size()
    top = visits.groupby(["customer_id", "month", visits.day.dt.weekday]).size().groupby("customer_id").max()
    members = read_table(spark, tables, "gym_members").toPandas().set_index("customer_id")
    names = {"class_name": read_table(spark, tables, "gym_classes").toPandas().set_index("class_code").class_name,
             "campaign_name": read_table(spark, tables, "gym_campaigns").toPandas().set_index("campaign_id").campaign_name}
    for row in scores.itertuples():
        m = members.loc[row.customer_id]
        has = {f"class_name_{names['class_name'].get(m.class_code)}", f"campaign_name_{names['campaign_name'].get(m.campaign_id)}",
               f"gender_{m.gender}"}
        start = m.start_date
        known = {"count_1": last[row.customer_id], "routine_flg": top[row.customer_id] >= 4,
                 "period": (2019 - start.year) * 12 + 4 - start.month - (start.day > 1)}
        x = Vectors.dense([float(known[f]) if f in known else float(f in has) for f in features])
        assert abs(model.predictProbability(x)[1] - row.probability) < 1e-12


def test_indicators_match_the_category(spark):
    rows = spark.createDataFrame([("a", "x", "p", "F"), ("b", None, "q", "M")],
                                 "customer_id string, campaign_name string, class_name string, gender string")
    got = churn.encode_features(rows, {"campaign_name": ["x"], "class_name": ["p", "q"], "gender": ["F"]})
    assert sorted(map(tuple, got.collect())) == [("a", 1, 1, 0, 1), ("b", 0, 0, 1, 0)]


def test_churn_row_audit_never_rises(spark, tables):
    rows = {r.stage: (r.leavers, r.stayers) for r in churn.run_churn_set_row_audit(spark, tables).collect()}
    used, each, kept = rows["usage_months"], rows["one_month_each"], rows["training_set"]
    assert all(a >= b >= c for a, b, c in zip(used, each, kept))
    assert all(a >= b for a, b in zip(rows["members"], each))


def test_forecast_scores_are_the_saved_line(spark, tables, tmp_path):
    forecast.run_visit_forecast_model(spark, tables, str(tmp_path / "model"))
    model = LinearRegressionModel.load(str(tmp_path / "model"))
    scores = forecast.run_visit_forecast_scoring(spark, tables, str(tmp_path / "model")).toPandas()
    monthly = forecast.monthly_visit_counts(forecast.read_table(spark, tables, "gym_visits"))
    counts = forecast.last_six_counts(monthly)[0].toPandas().set_index("customer_id")
    members = forecast.read_table(spark, tables, "gym_members").toPandas().set_index("customer_id")
    assert len(scores) > 0
    for row in scores.itertuples():
        start = members.start_date[row.customer_id]
        period = (2019 - start.year) * 12 + 4 - start.month - (start.day > 1)
        x = np.append(counts.loc[row.customer_id, forecast.LAG_NAMES].to_numpy(float), period)
        assert abs(x @ model.coefficients.toArray() + model.intercept - row.pred) < 1e-9


def test_segment_reports_cover_the_members(spark, tables):
    profile, z, seg = segments.segments_for(spark, tables)
    n = z.count()
    sizes = {r.cluster: r.members for r in segments.segment_profiles(seg, profile).collect()}
    assert sum(sizes.values()) == n and all(sizes.values())
    kept = segments.segment_retention(seg, profile).toPandas()
    assert kept[kept.flag == "is_deleted"].groupby("cluster").members.sum().to_dict() == sizes
    joined = segments.segment_size_by_month(seg, profile).toPandas()
    assert joined.groupby("cluster").members.sum().to_dict() == sizes
    points = segments.segment_pca(z, seg).toPandas()
    assert len(points) == n and abs(points.pc1.mean()) < 1e-9 and points.pc1.var() >= points.pc2.var()


def test_forecast_scoring_counts_the_visits_once(spark, tables, tmp_path, monkeypatch):
    calls = []
    counts = forecast.monthly_visit_counts
    monkeypatch.setattr(forecast, "monthly_visit_counts", lambda visits: calls.append(1) or counts(visits))
    assert forecast.run_visit_forecast_scoring(spark, tables, str(tmp_path / "no-model")).count() > 0
    assert len(calls) == 1



def test_segment_joins_send_no_member_table_through_the_driver(spark, capsys):
    rows = [(f"m{i}", *(float(i % 7 * j) for j in range(1, 6))) for i in range(40)]
    z = spark.createDataFrame(rows, ["customer_id", *segments.Z_FEATURES])
    points = segments.segment_pca(z, segments.kmeans_segments(z)[0])
    assert points.count() == 40
    points.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
