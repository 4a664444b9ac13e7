"""Churn: who is about to leave, and which features say so.

* Each leaver is observed at its notice month (one calendar month before
  the end date), each stayer at one random active month.
* Features: last month's visits (``count_1``), the routine flag, tenure at
  the row's month, and 0/1 indicators of campaign, class and gender (one
  baseline level of each dropped).  The routine flag is computed over the
  whole log, so it also sees months after the observation point -- a known
  leakage kept for comparability with the member profile.
* Classes are balanced exactly (every leaver, as many random stayers),
  split with exactly a quarter for testing, and fitted with Gini decision
  trees of unlimited depth and of depth five.

Every random draw is a seeded hash of the row key, so results do not depend
on partitioning; exact-size draws rank only one hash bucket (see
``operators.sampling``).  Trees are fitted by MLlib across executors; only
the fitted tree reaches the driver.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import month_key, month_start, shift_months, to_date_literal, whole_months_between
from custlens.operators.lags import calendar_lags, number_months
from custlens.operators.sampling import one_per_group, smallest_n_flag, split_test_rows
from custlens.plans.forecast import last_six_counts
from custlens.plans.membership import (load_members, member_profile, member_profile_from_cells, monthly_visit_counts,
                                       weekday_visit_counts)
from custlens.session import fresh_path, output_path, path_exists
from custlens.sources.tables import read_table, write_table

# Baseline level of each category, dropped from the indicators:
# the standard campaign, the night class and male members.
CAMPAIGN_BASELINE = "標準"
CLASS_BASELINE = "夜間"
GENDER_LEVELS = ["F"]

STAYER_SEED = 101
BALANCE_SEED = 202
SPLIT_SEED = 303
MAX_DEPTH_UNLIMITED = 30   # the deepest tree MLlib grows
MAX_BINS = 256             # enough candidate thresholds for counts and tenure in months


def previous_month_visits(monthly: DataFrame) -> DataFrame:
    """count_0 (this month) and count_1 (one month position back) per active (month, customer)."""
    numbered = number_months(monthly)
    lagged = calendar_lags(numbered, "customer_id", "month_idx", "count", [1], ["count_1"])
    return (lagged.where(F.col("month_idx") >= 1)
            .select("month", "customer_id", F.col("count").alias("count_0"), "count_1"))


def leaver_exit_months(members: DataFrame) -> DataFrame:
    """Leavers with an end date, at one calendar month before it (the notice month)."""
    exit_date = shift_months("end_date", -1)
    return (members.where((F.col("is_deleted") == 1) & F.col("end_date").isNotNull())
            .select("customer_id", "end_date", exit_date.alias("exit_date"), month_key(exit_date).alias("exit_month")))


def stayer_month_sample(prev: DataFrame, members: DataFrame, seed: int = STAYER_SEED) -> DataFrame:
    """One active month per stayer, each equally likely, repeatable for a seed."""
    stayers = members.where(F.col("is_deleted") == 0).select("customer_id")
    rows = prev.join(stayers, "customer_id", "left_semi")
    return one_per_group(rows, ["customer_id"], seed, ["customer_id", "month"]).select(
        "customer_id", "month", "count_0", "count_1")


def observed_months(prev: DataFrame, profile: DataFrame, seed: int = STAYER_SEED) -> DataFrame:
    """One row per member who visited: leavers at their notice month, stayers at a random active month."""
    attrs = profile.select("customer_id", "is_deleted", "end_date", "routine_flg", "campaign_name", "class_name", "gender",
                           "start_date")
    notice = (F.col("is_deleted") == 1) & (F.col("month") == month_key(shift_months("end_date", -1)))
    rows = prev.join(attrs, "customer_id").where((F.col("is_deleted") == 0) | notice)
    return one_per_group(rows, ["customer_id"], seed, ["customer_id", "month"])


def with_last_month(observed: DataFrame) -> DataFrame:
    """The observed months that have a count for the month before."""
    return observed.where(F.col("count_1").isNotNull())


def churn_training_set(prev: DataFrame, profile: DataFrame, seed: int = STAYER_SEED) -> DataFrame:
    """Leavers at their notice month plus one random month per stayer, with features.

    The month is drawn before rows without ``count_1`` are dropped.
    """
    return (with_last_month(observed_months(prev, profile, seed))
            .select("customer_id", "month", "is_deleted", "count_1", "routine_flg",
                    whole_months_between("start_date", month_start("month")).alias("period"), "campaign_name",
                    "class_name", "gender"))


def churn_set_row_audit(prev: DataFrame, profile: DataFrame, seed: int = STAYER_SEED) -> DataFrame:
    """How many leavers' and stayers' rows each step towards the training set keeps."""
    observed = write_table(observed_months(prev, profile, seed), fresh_path(prev.sparkSession, "observed-months"))
    stages = {"members": profile, "usage_months": prev.join(profile.select("customer_id", "is_deleted"), "customer_id"),
              "one_month_each": observed, "training_set": with_last_month(observed)}
    counts = [rows.agg(F.count_if(F.col("is_deleted") == 1).alias("leavers"), F.count_if(F.col("is_deleted") == 0).alias("stayers"))
              .select(F.lit(stage).alias("stage"), "leavers", "stayers") for stage, rows in stages.items()]
    return reduce(DataFrame.unionByName, counts)


def category_levels(classes: DataFrame, campaigns: DataFrame) -> dict[str, list[str]]:
    """Indicator levels per category: master values in code order, baseline dropped."""
    cmp = [r[0] for r in campaigns.orderBy("campaign_id").select("campaign_name").collect()
           if r[0] != CAMPAIGN_BASELINE]
    cls = [r[0] for r in classes.orderBy("class_code").select("class_name").collect() if r[0] != CLASS_BASELINE]
    return {"campaign_name": cmp, "class_name": cls, "gender": list(GENDER_LEVELS)}


def feature_names(levels: dict[str, list[str]]) -> list[str]:
    """Model feature order: count_1, routine_flg, period, then the indicators."""
    return ["count_1", "routine_flg", "period"] + [f"{c}_{v}" for c in ("campaign_name", "class_name", "gender")
                                                   for v in levels[c]]


def encode_features(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Replace the category columns by 0/1 indicators; a missing category gives all zeros."""
    ind = {f"{c}_{v}": F.col(c).eqNullSafe(F.lit(v)).cast("int") for c in ("campaign_name", "class_name", "gender")
           for v in levels[c]}
    keep = [c for c in df.columns if c not in ("campaign_name", "class_name", "gender")]
    return df.select(*keep, *[e.alias(n) for n, e in ind.items()])


def balance_classes(encoded: DataFrame, seed: int = BALANCE_SEED) -> DataFrame:
    """Every leaver and exactly as many stayers, drawn without replacement."""
    leavers = encoded.where(F.col("is_deleted") == 1)
    n = leavers.count()
    stayers = encoded.where(F.col("is_deleted") == 0)
    drawn = smallest_n_flag(stayers, n, seed, ["customer_id"], "_drawn").where("_drawn").drop("_drawn")
    return leavers.unionByName(drawn)


def _assemble(rows: DataFrame, features: list[str]) -> DataFrame:
    vec = VectorAssembler(inputCols=features, outputCol="features")
    return vec.transform(rows.withColumns({c: F.col(c).cast("double") for c in features})
                         .withColumn("label", F.col("is_deleted").cast("double")))


def fit_trees(rows: DataFrame, features: list[str]):
    """Fit the unlimited and depth-5 trees on the train rows; accuracy per (model, split)."""
    data = _assemble(rows, features)
    train = data.where(F.col("split") == "train")
    models = {}
    for name, depth in (("unlimited", MAX_DEPTH_UNLIMITED), ("depth_5", 5)):
        dt = DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity="gini", maxDepth=depth,
                                    maxBins=MAX_BINS, minInstancesPerNode=1, minInfoGain=0.0, seed=0)
        models[name] = dt.fit(train)
    acc = None
    for name, m in models.items():
        a = (m.transform(data).groupBy("split")
             .agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
             .select(F.lit(name).alias("model"), "split", "accuracy"))
        acc = a if acc is None else acc.unionByName(a)
    return models, acc


def held_out_predictions(models: dict, rows: DataFrame, features: list[str]) -> DataFrame:
    """Held-out rows with the actual label and each tree's predicted label side by side."""
    data = _assemble(rows.where(F.col("split") == "test"), features)
    for name, m in models.items():
        tagged = m.copy({m.predictionCol: f"pred_{name}", m.rawPredictionCol: f"_raw_{name}",
                         m.probabilityCol: f"_prob_{name}"})
        data = tagged.transform(data)
    return data.select("customer_id", "month", F.col("is_deleted").alias("actual"),
                       *[F.col(f"pred_{name}").cast("int").alias(f"pred_{name}") for name in models])


# --------------------------------------------------------------------------- jobs
def _inputs(spark, tables_dir):
    members, classes, campaigns, visits = (read_table(spark, tables_dir, n) for n in
                                           ("gym_members", "gym_classes", "gym_campaigns", "gym_visits"))
    monthly = monthly_visit_counts(visits)
    return members, classes, campaigns, visits, monthly


def run_previous_month_visits(spark, tables_dir):
    return previous_month_visits(monthly_visit_counts(read_table(spark, tables_dir, "gym_visits")))


def run_leaver_exit_months(spark, tables_dir):
    return leaver_exit_months(read_table(spark, tables_dir, "gym_members"))


def run_stayer_month_sample(spark, tables_dir):
    members, _c, _p, _v, monthly = _inputs(spark, tables_dir)
    return stayer_month_sample(previous_month_visits(monthly), members)


def training_set(spark, tables_dir) -> DataFrame:
    members, classes, campaigns, visits, monthly = _inputs(spark, tables_dir)
    profile = member_profile(members, classes, campaigns, visits)
    return churn_training_set(previous_month_visits(monthly), profile)


def run_churn_training_set(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Job: the churn training table, written."""
    return write_table(training_set(spark, tables_dir), out or output_path(spark, "churn_training_set", tables_dir))


def run_churn_set_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, classes, campaigns, visits, monthly = _inputs(spark, tables_dir)
    profile = write_table(member_profile(members, classes, campaigns, visits), fresh_path(spark, "member-profile"))
    return churn_set_row_audit(previous_month_visits(monthly), profile)


def encoded_set(spark, tables_dir) -> tuple[DataFrame, dict]:
    """The encoded training set, built for one run in its own folder, and the category levels."""
    levels = category_levels(read_table(spark, tables_dir, "gym_classes"), read_table(spark, tables_dir, "gym_campaigns"))
    train = run_churn_training_set(spark, tables_dir, fresh_path(spark, "churn-training-set"))
    return encode_features(train, levels), levels


def run_churn_feature_encoding(spark, tables_dir):
    enc, levels = encoded_set(spark, tables_dir)
    return enc.select("customer_id", "is_deleted", *feature_names(levels))


def balanced_split(spark, tables_dir):
    enc, levels = encoded_set(spark, tables_dir)
    bal = balance_classes(enc)
    return split_test_rows(bal, SPLIT_SEED, ["customer_id"]), levels


def run_churn_class_balance(spark, tables_dir):
    enc, _levels = encoded_set(spark, tables_dir)
    return balance_classes(enc).select("customer_id", "is_deleted")


def run_churn_train_test_split(spark, tables_dir):
    rows, _levels = balanced_split(spark, tables_dir)
    return rows.select("customer_id", "split")


def tree_path(spark, tables_dir):
    return output_path(spark, "churn_tree_depth_5", tables_dir)


def fitted_trees(spark: SparkSession, tables_dir: str):
    """Both trees fitted on a new draw of the training set: models, accuracy, feature order and category levels."""
    rows, levels = balanced_split(spark, tables_dir)
    feats = feature_names(levels)
    models, acc = fit_trees(rows, feats)
    return models, acc, feats, levels


def run_churn_tree_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Job: fit both trees, save the depth-5 tree with its feature order and levels, and report accuracy."""
    models, acc, feats, levels = fitted_trees(spark, tables_dir)
    path = model_dir or tree_path(spark, tables_dir)
    models["depth_5"].write().overwrite().save(f"{path}/model")
    meta = json.dumps({"features": feats, "levels": levels}, ensure_ascii=False)
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")
    return acc


def run_churn_test_predictions(spark, tables_dir):
    """Job: actual and predicted leaving on the held-out churn rows, for both trees."""
    rows, levels = balanced_split(spark, tables_dir)
    feats = feature_names(levels)
    models, _acc = fit_trees(rows, feats)
    return held_out_predictions(models, rows, feats)


def run_churn_feature_importance(spark, tables_dir):
    models, _acc, feats, _levels = fitted_trees(spark, tables_dir)
    imp = models["depth_5"].featureImportances.toArray()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(feats, imp)], "feature string, importance double")


def load_tree(spark: SparkSession, path: str):
    """The saved depth-5 tree with its feature order and category levels."""
    model = DecisionTreeClassificationModel.load(f"{path}/model")
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    return model, meta["features"], meta["levels"]


def churn_scoring(model, feats, levels, profile: DataFrame, monthly: DataFrame) -> DataFrame:
    """Probability of leaving next month for every current member active in the last month."""
    counts, target = last_six_counts(monthly)
    last = counts.select("customer_id", F.col("count_0").alias("count_1")).where(F.col("count_1").isNotNull())
    current = (profile.where((F.col("is_deleted") == 0) & F.col("end_date").isNull())
               .select("customer_id", "routine_flg", "campaign_name", "class_name", "gender", "start_date"))
    rows = (current.join(last, "customer_id", "inner")
            .withColumn("period", whole_months_between("start_date", to_date_literal(target))))
    enc = encode_features(rows, levels)
    vec = VectorAssembler(inputCols=feats, outputCol="features")
    scored = model.transform(vec.transform(enc.withColumns({c: F.col(c).cast("double") for c in feats})))
    p1 = vector_to_array("probability")[1]
    return scored.select("customer_id", (p1 > 0.5).cast("int").alias("prediction"), p1.alias("probability"))


def run_churn_scoring(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Job: score current members with the saved depth-5 tree (with a newly fitted one if none is saved)."""
    path = model_dir or tree_path(spark, tables_dir)
    if path_exists(spark, f"{path}/meta/_SUCCESS"):
        model, feats, levels = load_tree(spark, path)
    else:
        models, _acc, feats, levels = fitted_trees(spark, tables_dir)
        model = models["depth_5"]
    members, classes, campaigns, visits = load_members(spark, tables_dir)
    per_day = write_table(weekday_visit_counts(visits), fresh_path(spark, "weekday-visits"))
    monthly = per_day.groupBy("month", "customer_id").agg(F.sum("n").alias("count"))
    profile = member_profile_from_cells(members, classes, campaigns, per_day)
    return churn_scoring(model, feats, levels, profile, monthly)


# --------------------------------------------------------------------------- SQL
PREVIOUS_MONTH_VISITS_SQL = """
WITH c AS (SELECT strftime(usedate, '%Y%m') AS month, customer_id, COUNT(*) AS count
           FROM (SELECT DISTINCT * FROM gym_visits WHERE customer_id IS NOT NULL) GROUP BY 1, 2),
mi AS (SELECT month, CAST(ROW_NUMBER() OVER (ORDER BY month) - 1 AS INTEGER) AS idx FROM (SELECT DISTINCT month FROM c)),
n AS (SELECT c.*, mi.idx FROM c JOIN mi USING (month))
SELECT n.month, n.customer_id, n.count AS count_0, p.count AS count_1
FROM n LEFT JOIN n p ON p.customer_id = n.customer_id AND p.idx = n.idx - 1
WHERE n.idx >= 1
"""

LEAVER_EXIT_MONTHS_SQL = """
SELECT customer_id, end_date, CAST(end_date - INTERVAL 1 MONTH AS DATE) AS exit_date,
       strftime(end_date - INTERVAL 1 MONTH, '%Y%m') AS exit_month
FROM gym_members WHERE is_deleted = 1 AND end_date IS NOT NULL
"""
