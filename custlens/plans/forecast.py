"""Visit forecast: next month's visits from the six months before and tenure.

* ``visit_lag_features`` -- for each active (month, customer) from the 7th
  month present on, that month's count and the counts 1..6 calendar
  positions back (null where inactive; gaps are never filled or skipped).
* ``visit_forecast_training_set`` -- rows with six active months before,
  for members who joined on or after the cohort cut-off, with tenure at the
  first day of the row's month.
* ``visit_forecast_model`` -- ordinary least squares with intercept, fitted
  by MLlib's normal-equation solver (the Gram matrix is summed across
  executors; only a 8 x 8 system reaches the driver), on a repeatable
  split whose test side has exactly ceil(n / 4) rows.
* ``visit_forecast_scoring`` -- batch prediction for current recent joiners.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import month_start, to_date_literal, whole_months_between
from custlens.operators.lags import calendar_lags, month_list, number_months
from custlens.operators.sampling import split_test_rows
from custlens.plans.membership import monthly_visit_counts
from custlens.session import fresh_path, output_path, path_exists
from custlens.sources.tables import read_table, write_table

COHORT_CUTOFF = "2018-04-01"   # recent joiners: start_date on or after this day
LAG_NAMES = [f"count_{j}" for j in range(6)]
FEATURES = LAG_NAMES + ["period"]
SPLIT_SEED = 11


def visit_lag_features(monthly: DataFrame) -> DataFrame:
    """count_pred and count_0..count_5 (1..6 month positions back) per active (month, customer)."""
    numbered = number_months(monthly)
    lagged = calendar_lags(numbered, "customer_id", "month_idx", "count", range(1, 7), LAG_NAMES)
    return (lagged.where(F.col("month_idx") >= 6)
            .select("month", "customer_id", F.col("count").alias("count_pred"), *LAG_NAMES))


def forecast_training_set(lags: DataFrame, members: DataFrame, cutoff: str = COHORT_CUTOFF) -> DataFrame:
    """Complete lag rows of recent joiners, with tenure at the first day of the row's month."""
    cohort = members.where(F.col("start_date") >= to_date_literal(cutoff)).select("customer_id", "start_date")
    complete = lags.where(~F.greatest(*[F.col(c).isNull() for c in LAG_NAMES]))
    return (complete.join(cohort, "customer_id", "inner")
            .select("month", "customer_id", "count_pred", *LAG_NAMES,
                    whole_months_between("start_date", month_start("month")).alias("period")))


def fit_forecast(training: DataFrame, seed: int = SPLIT_SEED):
    """Split, fit OLS on the train side and report coefficients and R^2 per side.

    Returns ``(model, report, split_rows)``.
    """
    split = split_test_rows(training, seed, ["month", "customer_id"])
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features")
    assembled = vec.transform(split.withColumns({c: F.col(c).cast("double") for c in FEATURES}))
    train = assembled.where(F.col("split") == "train")
    lr = LinearRegression(featuresCol="features", labelCol="count_pred", solver="normal", regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, standardization=False)
    model = lr.fit(train)
    scored = model.transform(assembled)
    y, p = F.col("count_pred").cast("double"), F.col("prediction")
    r2 = (scored.groupBy("split").agg(F.sum((y - p) ** 2).alias("sse"), F.sum(y).alias("sy"),
                                      F.sum(y * y).alias("syy"), F.count(F.lit(1)).alias("n"))
          .select(F.concat(F.lit("r2_"), F.col("split")).alias("term"),
                  (1 - F.col("sse") / (F.col("syy") - F.col("sy") * F.col("sy") / F.col("n"))).alias("value")))
    spark = training.sparkSession
    coefs = spark.createDataFrame(
        [(f, float(c)) for f, c in zip(FEATURES, model.coefficients.toArray())] + [("intercept", float(model.intercept))],
        "term string, value double")
    return model, coefs.unionByName(r2), split


def forecast_residuals(model: LinearRegressionModel, split: DataFrame) -> DataFrame:
    """Actual and predicted visits and the error (predicted - actual) on every held-out row."""
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features")
    test = split.where(F.col("split") == "test")
    scored = model.transform(vec.transform(test.withColumns({c: F.col(c).cast("double") for c in FEATURES})))
    return scored.select("month", "customer_id", F.col("count_pred").alias("actual"),
                         F.col("prediction").alias("predicted"),
                         (F.col("prediction") - F.col("count_pred")).alias("error"))


def last_six_counts(monthly: DataFrame) -> tuple[DataFrame, str]:
    """Per customer, counts in the six month positions before the month after the last one.

    Returns the frame (customer_id, count_0..count_5; count_0 the latest) and
    the target month's first day as ISO text.  ``monthly`` should be a written table.
    """
    months = month_list(monthly)
    numbered = number_months(monthly)
    last = len(months) - 1
    aggs = [F.max(F.when(F.col("month_idx") == last - j, F.col("count"))).alias(f"count_{j}") for j in range(6)]
    counts = numbered.where(F.col("month_idx") >= last - 5).groupBy("customer_id").agg(*aggs)
    y, m = int(months[-1][:4]), int(months[-1][4:])
    y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return counts, f"{y:04d}-{m:02d}-01"


def forecast_scoring(model: LinearRegressionModel, monthly: DataFrame, members: DataFrame,
                     cutoff: str = COHORT_CUTOFF) -> DataFrame:
    """Predicted visits next month for current recent joiners active in each of the last six months."""
    counts, target = last_six_counts(monthly)
    current = members.where((F.col("start_date") >= to_date_literal(cutoff)) & F.col("end_date").isNull())
    rows = (current.select("customer_id", "start_date").join(counts, "customer_id", "inner")
            .where(~F.greatest(*[F.col(c).isNull() for c in LAG_NAMES]))
            .withColumn("period", whole_months_between("start_date", to_date_literal(target))))
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features")
    scored = model.transform(vec.transform(rows.withColumns({c: F.col(c).cast("double") for c in FEATURES})))
    return scored.select("customer_id", F.col("prediction").alias("pred"))


# --------------------------------------------------------------------------- jobs
def _lags(spark, tables_dir):
    return visit_lag_features(monthly_visit_counts(read_table(spark, tables_dir, "gym_visits")))


def run_visit_lag_features(spark, tables_dir):
    return _lags(spark, tables_dir)


def run_visit_forecast_training_set(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Job: the forecast training table, written."""
    res = forecast_training_set(_lags(spark, tables_dir), read_table(spark, tables_dir, "gym_members"))
    return write_table(res, out or output_path(spark, "visit_forecast_training_set", tables_dir))


def written_monthly_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts in a folder of this run: the visit log is read and de-duplicated once, however often they are used."""
    return write_table(monthly_visit_counts(read_table(spark, tables_dir, "gym_visits")), fresh_path(spark, "monthly-visits"))


def fitted_forecast(spark: SparkSession, tables_dir: str, monthly: DataFrame | None = None):
    """The forecast fitted on a training set that this run builds in its own folder, from ``monthly`` if given."""
    lags = visit_lag_features(written_monthly_visits(spark, tables_dir) if monthly is None else monthly)
    training = forecast_training_set(lags, read_table(spark, tables_dir, "gym_members"))
    return fit_forecast(write_table(training, fresh_path(spark, "visit-forecast-training-set")))


def model_path(spark: SparkSession, tables_dir: str) -> str:
    return output_path(spark, "visit_forecast_model", tables_dir)


def run_visit_forecast_model(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Job: fit the forecast model, save it for scoring, and report coefficients and R^2."""
    model, report, _split = fitted_forecast(spark, tables_dir)
    model.write().overwrite().save(out or model_path(spark, tables_dir))
    return report


def run_visit_forecast_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: where the forecast misses -- actual, predicted and error on the held-out rows."""
    model, _report, split = fitted_forecast(spark, tables_dir)
    return forecast_residuals(model, split)


def run_visit_forecast_scoring(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Job: score current recent joiners with the saved model (with a newly fitted one if none is saved)."""
    path = model_dir or model_path(spark, tables_dir)
    monthly = written_monthly_visits(spark, tables_dir)
    if path_exists(spark, f"{path}/metadata/_SUCCESS"):
        model = LinearRegressionModel.load(path)
    else:
        model, _report, _split = fitted_forecast(spark, tables_dir, monthly)
    return forecast_scoring(model, monthly, read_table(spark, tables_dir, "gym_members"))


# --------------------------------------------------------------------------- SQL
# DuckDB statement of the lag table, written the way the series was first
# built: one self-join per lag on the month position.
VISIT_LAG_FEATURES_SQL = """
WITH c AS (SELECT strftime(usedate, '%Y%m') AS month, customer_id, COUNT(*) AS count
           FROM (SELECT DISTINCT * FROM gym_visits WHERE customer_id IS NOT NULL) GROUP BY 1, 2),
mi AS (SELECT month, CAST(ROW_NUMBER() OVER (ORDER BY month) - 1 AS INTEGER) AS idx FROM (SELECT DISTINCT month FROM c)),
n AS (SELECT c.*, mi.idx FROM c JOIN mi USING (month))
SELECT n.month, n.customer_id, n.count AS count_pred,
""" + ",\n".join(f"  l{j}.count AS count_{j}" for j in range(6)) + "\nFROM n\n" + "\n".join(
    f"LEFT JOIN n l{j} ON l{j}.customer_id = n.customer_id AND l{j}.idx = n.idx - {j + 1}" for j in range(6)
) + "\nWHERE n.idx >= 6\n"

VISIT_FORECAST_TRAINING_SET_SQL = f"""
WITH l AS ({VISIT_LAG_FEATURES_SQL})
SELECT l.*, {{tenure}} AS period
FROM l JOIN gym_members m ON l.customer_id = m.customer_id
WHERE m.start_date >= DATE '{COHORT_CUTOFF}'
  AND count_0 IS NOT NULL AND count_1 IS NOT NULL AND count_2 IS NOT NULL
  AND count_3 IS NOT NULL AND count_4 IS NOT NULL AND count_5 IS NOT NULL
"""


def _fill_tenure():
    from custlens.plans.membership import tenure_sql
    return VISIT_FORECAST_TRAINING_SET_SQL.replace(
        "{tenure}", tenure_sql("m.start_date", "CAST(strptime(l.month, '%Y%m') AS DATE)"))


VISIT_FORECAST_TRAINING_SET_SQL = _fill_tenure()
