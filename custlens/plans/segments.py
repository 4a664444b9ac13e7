"""Behavioural segments of members: z-scores, k-means and principal components.

* Features are the member profile's mean, median, max and min monthly
  visits and tenure, standardised with the population deviation (a
  constant feature becomes 0).
* k-means (k = 4, seed 0) is initialised by MLlib's k-means|| and then
  iterated until no member changes its cluster: every centroid is the mean of
  its members and every member is nearest its own centroid.  A cluster that
  runs empty starts anew at the member farthest from its centroid.  Each iteration is
  one aggregate of k x 5 sums across executors.  Clusters are numbered by
  their centroid's z_mean, ties by z_median.
* The first two principal components come from the 5 x 5 covariance matrix
  (aggregated across executors), each signed so that its largest loading is
  positive.

Input partitioning is fixed by a hash of customer_id before fitting, so the
same input and seed always give the same clusters.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import month_key
from custlens.plans.membership import profile_for
from custlens.session import fresh_path, output_path, shared_dir
from custlens.sources.tables import write_table

RAW_FEATURES = ["mean", "median", "max", "min", "membership_period"]
Z_FEATURES = [f"z_{c}" for c in RAW_FEATURES]
K = 4
SEED = 0


def standardize(profile: DataFrame) -> DataFrame:
    """Population z-scores of the five features over members having all five."""
    rows = profile.where(~F.greatest(*[F.col(c).isNull() for c in RAW_FEATURES]))
    stats = rows.agg(*[x for c in RAW_FEATURES for x in (F.avg(F.col(c).cast("double")).alias(f"a_{c}"),
                                                         F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"))]).first()
    cols = []
    for c in RAW_FEATURES:
        avg, sd = stats[f"a_{c}"], stats[f"s_{c}"]
        if sd is None or sd == 0:
            cols.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            cols.append(((F.col(c).cast("double") - F.lit(avg)) / F.lit(sd)).alias(f"z_{c}"))
    return rows.select("customer_id", *cols)


def _squares(centers: list[list[float]]) -> list:
    return [sum((F.col(z) - F.lit(c[i])) ** 2 for i, z in enumerate(Z_FEATURES)) for c in centers]


def _distance(centers: list[list[float]]):
    """Column: squared distance to the nearest centre."""
    return F.array_min(F.array(*_squares(centers)))


def _nearest(centers: list[list[float]]):
    """Column: index of the nearest centre (ties to the lower index)."""
    d = _squares(centers)
    best = F.lit(0)
    best_d = d[0]
    for j in range(1, len(d)):
        best = F.when(d[j] < best_d, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, d[j])
    return best


def kmeans_segments(z: DataFrame, k: int = K, seed: int = SEED) -> tuple[DataFrame, list[list[float]]]:
    """Cluster members to a k-means fixed point; returns (customer_id, cluster) and the centroids."""
    parts = int(z.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = (z.repartition(parts, "customer_id").sortWithinPartitions("customer_id")
            .persist(StorageLevel.MEMORY_AND_DISK))
    vec = VectorAssembler(inputCols=Z_FEATURES, outputCol="features")
    km = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="features")
    centers = [list(map(float, c)) for c in km.fit(vec.transform(data)).clusterCenters()]
    before = None
    while True:
        groups = (data.groupBy(_nearest(centers).alias("cluster"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("customer_id").cast("decimal(38,0)")).alias("ids"),
                       *[F.avg(z).alias(z) for z in Z_FEATURES]).orderBy("cluster").collect())
        members = [(r["cluster"], r["n"], r["ids"]) for r in groups]
        if members == before:  # no member changed its cluster
            break
        centers, before = [[r[z] for z in Z_FEATURES] for r in groups], members
        for _ in range(k - len(centers)):
            far = data.agg(F.max_by(F.array(*Z_FEATURES), F.struct(_distance(centers), "customer_id")).alias("point"),
                           F.max(_distance(centers)).alias("distance")).first()
            if far["distance"]:  # else there are fewer than k distinct points
                centers, before = [*centers, far["point"]], None
    order = sorted(range(len(centers)), key=lambda j: (centers[j][0], centers[j][1]))
    rank = {old: new for new, old in enumerate(order)}
    relabel = F.create_map(*[x for old, new in rank.items() for x in (F.lit(old), F.lit(new))])
    # The (customer, cluster) table is checkpointed to the shared folder so the
    # cached feature rows can be released before returning.
    shared_dir(z.sparkSession)
    out = data.select("customer_id", relabel[_nearest(centers)].cast("int").alias("cluster")).checkpoint(eager=True)
    data.unpersist()
    # The table has a row per member: joins sort and merge it, so that no side passes through the driver.
    return out.hint("merge"), [centers[j] for j in order]


def segment_profiles(segments: DataFrame, profile: DataFrame) -> DataFrame:
    """Size and average raw features of each cluster."""
    return (segments.join(profile, "customer_id", "inner").groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("members"), *[F.avg(c).cast("double").alias(c) for c in RAW_FEATURES]))


def segment_retention(segments: DataFrame, profile: DataFrame) -> DataFrame:
    """Members per (cluster, flag, value) for the leaving status and the routine flag."""
    j = segments.join(profile, "customer_id", "inner")
    st = F.stack(F.lit(2), F.lit("is_deleted"), F.col("is_deleted").cast("int"),
                 F.lit("routine_flg"), F.col("routine_flg").cast("int")).alias("flag", "value")
    return (j.select("cluster", st).where(F.col("value").isNotNull())
            .groupBy("cluster", "flag", "value").agg(F.count(F.lit(1)).alias("members")))


def principal_components(z: DataFrame, k: int = 2) -> list[list[float]]:
    """Top-k unit eigenvectors of the covariance of the z features, largest loading positive."""
    vec = VectorAssembler(inputCols=Z_FEATURES, outputCol="features")
    pc = PCA(k=k, inputCol="features").fit(vec.transform(z)).pc.toArray()
    comps = []
    for j in range(k):
        v = [float(x) for x in pc[:, j]]
        big = max(range(len(v)), key=lambda i: abs(v[i]))
        if v[big] < 0:
            v = [-x for x in v]
        comps.append(v)
    return comps


def segment_pca(z: DataFrame, segments: DataFrame) -> DataFrame:
    """pc1 and pc2 of each member's z-vector, with its cluster."""
    v1, v2 = principal_components(z)
    def dot(v):
        return sum(F.col(c) * F.lit(w) for c, w in zip(Z_FEATURES, v))
    return z.select("customer_id", dot(v1).alias("pc1"), dot(v2).alias("pc2")).join(segments, "customer_id", "inner")


# --------------------------------------------------------------------------- jobs
def run_segment_feature_standardize(spark, tables_dir):
    return standardize(profile_for(spark, tables_dir))


def segments_for(spark, tables_dir):
    profile = write_table(profile_for(spark, tables_dir), fresh_path(spark, "member-profile"))
    z = standardize(profile)
    seg, _centers = kmeans_segments(z)
    return profile, z, seg


def run_member_segments(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Job: each member's cluster, written to the member segment table."""
    _p, _z, seg = segments_for(spark, tables_dir)
    return write_table(seg, out or output_path(spark, "member_segments", tables_dir))


def run_segment_profiles(spark, tables_dir):
    profile, _z, seg = segments_for(spark, tables_dir)
    return segment_profiles(seg, profile)


def run_segment_retention(spark, tables_dir):
    profile, _z, seg = segments_for(spark, tables_dir)
    return segment_retention(seg, profile)


def segment_size_by_month(segments: DataFrame, members: DataFrame) -> DataFrame:
    """Members per cluster and joining month."""
    return (segments.join(members.select("customer_id", month_key("start_date").alias("start_month")), "customer_id")
            .groupBy("cluster", "start_month").agg(F.count(F.lit(1)).alias("members")))


def run_segment_size_by_month(spark, tables_dir):
    profile, _z, seg = segments_for(spark, tables_dir)
    return segment_size_by_month(seg, profile)


def run_segment_pca(spark, tables_dir):
    _p, z, seg = segments_for(spark, tables_dir)
    return segment_pca(z, seg)
