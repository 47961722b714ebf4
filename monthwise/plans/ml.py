"""Feature mart and models: regression of the unemployment rate,
k-means clustering of area profiles, principal components.

The mart has one row per area-month; it is written once to the shared
checkpoint folder and every model reads it from there. Models use Spark ML
(k-means||) and the library's own forest and boosted trees, never a local library.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from monthwise.functions.text import month_of, year_of
from monthwise.operators.boosting import fit_boosted_trees
from monthwise.operators.forest import Forest, fit_forest
from monthwise.operators.persist import materialize
from monthwise.operators.position import contiguous_fold, global_positions
from monthwise.plans.dimensions import area_dimension
from monthwise.plans.facts import FACT_CTES_SQL, age_fact, education_fact, insurance_fact, population_fact, survey_fact
from monthwise.session import fresh_dir
from monthwise.sources.tables import Tables, as_tables

TARGET = "unemployment_rate"
FEATURES = ["total_pop", "labor_force_ratio", "employment_ratio", "year", "month", "area_id",
            "insurance_coverage_rate", "youth_employment_rate", "college_employment_rate", "turnover_rate"]
PROFILE_COLUMNS = ["unemployment_rate", "employment_ratio", "insurance_coverage_rate", "youth_employment_rate"]
RF_PARAMS = {"trees": 200, "depth": 15, "seed": 42}
GBT_PARAMS = {"trees": 200, "depth": 5, "step": 0.1}
TRAIN_FRACTION = 0.8
FOLDS = 5
#: k-means must have settled by then.
MAX_ITERATIONS = 1000


def _ratio(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def build_feature_mart(tables: Tables, youth_bands=(1, 2), college_level: int = 4) -> DataFrame:
    """One row per area-month with the rate, population, insurance, youth and
    tertiary employment and six derived ratios."""
    key = ["area_id", "year_month"]
    names = area_dimension(tables).select("area_id", "area_name")
    base = (survey_fact(tables).join(names, "area_id").join(population_fact(tables), key)
            .filter(F.col("total_pop") > 0))
    age = age_fact(tables).groupBy(*key).agg(
        F.sum(F.when(F.col("age_group_id").isin(*youth_bands), F.col("employed_count"))).alias("youth_employed"),
        F.sum("employed_count").alias("age_total"))
    edu = education_fact(tables).groupBy(*key).agg(
        F.sum(F.when(F.col("education_id") == college_level, F.col("employed_count"))).alias("college_employed"),
        F.sum("employed_count").alias("edu_total"))
    mart = (base.join(insurance_fact(tables), key, "left").join(age, key, "left").join(edu, key, "left"))
    return mart.select(
        "area_id", "area_name", "year_month", "unemployment_rate", "total_pop", "insured_count", "new_insured",
        "terminated_insured", F.col("youth_employed").cast("bigint"), F.col("college_employed").cast("bigint"),
        _ratio("labor_force", "total_pop").alias("labor_force_ratio"),
        _ratio("employed_persons", "total_pop").alias("employment_ratio"),
        _ratio("insured_count", "employed_persons").alias("insurance_coverage_rate"),
        _ratio("youth_employed", "age_total").alias("youth_employment_rate"),
        _ratio("college_employed", "edu_total").alias("college_employment_rate"),
        F.try_divide((F.col("new_insured") + F.col("terminated_insured")).cast("double"),
                     F.col("insured_count")).alias("turnover_rate"),
        year_of("year_month").alias("year"), month_of("year_month").alias("month"))


def feature_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly per-area feature table, written to the shared folder and read back."""
    return materialize(spark, build_feature_mart(as_tables(spark, base_dir)), "feature_mart")


def split_rows(mart: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Complete mart rows with their 0-based position in (year_month, area_id)
    order and 'train' for positions below floor(fraction * n), else 'test'."""
    complete = mart.na.drop(how="any", subset=[TARGET, *FEATURES])
    positioned = global_positions(complete, "year_month", "area_id")
    n = positioned.count()
    cut = math.floor(fraction * n)
    return positioned.withColumn("split", F.when(F.col("position") < cut, "train").otherwise("test"))


def temporal_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete feature-mart rows split into train and test by time order."""
    return split_rows(feature_mart(spark, base_dir)).select("area_id", "year_month", "position", "split")


def with_folds(split: DataFrame, k: int = FOLDS) -> DataFrame:
    """Training rows with their contiguous fold (0..k-1) by position."""
    train = split.filter(F.col("split") == "train")
    m = train.count()
    return train.withColumn("fold", contiguous_fold(F.col("position"), m, k))


def contiguous_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five contiguous, unshuffled cross-validation folds over the training rows."""
    return with_folds(split_rows(feature_mart(spark, base_dir))).select("area_id", "year_month", "fold")


def _assembled(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector (all ten features as doubles); key columns keep their types."""
    cast = df.select("*", *[F.col(c).cast("double").alias(f"_x_{c}") for c in FEATURES])
    vec = VectorAssembler(inputCols=[f"_x_{c}" for c in FEATURES], outputCol="features").transform(cast)
    return vec.drop(*[f"_x_{c}" for c in FEATURES])


def fit_model(name: str, rows: DataFrame) -> Forest:
    """Fit a regressor; equal rows give an equal model."""
    if name == "random_forest":
        return fit_forest(rows, FEATURES, TARGET, **RF_PARAMS)
    return fit_boosted_trees(rows, FEATURES, TARGET, **GBT_PARAMS)


def regression_scores(pred: DataFrame, label: str = TARGET, prediction: str = "prediction") -> DataFrame:
    """One row: n, r2 = 1 - SSE/SST and rmse = sqrt(SSE/n), by plain aggregates."""
    stats = pred.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("_mean"),
                     F.sum((F.col(label) - F.col(prediction)) ** 2).alias("_sse"),
                     F.sum(F.col(label) * F.col(label)).alias("_syy"), F.sum(label).alias("_sy"))
    sst = F.col("_syy") - F.col("_sy") * F.col("_mean")
    return stats.select("n", (F.lit(1.0) - F.try_divide(F.col("_sse"), sst)).alias("r2"),
                        F.sqrt(F.try_divide(F.col("_sse"), F.col("n"))).alias("rmse"))


def model_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """The split rows with their feature vector, stored in the shared folder."""
    return materialize(spark, _assembled(split_rows(feature_mart(spark, base_dir))), "model_input")


def _trained(spark: SparkSession, name: str, data: DataFrame) -> Forest:
    """A model of the training rows, saved in the shared folder."""
    model = fit_model(name, data.filter("split = 'train'"))
    model.save(spark, fresh_dir(spark, "models", name))
    return model


def _test_scores(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    data = model_input(spark, base_dir)
    scores = regression_scores(_trained(spark, name, data).transform(data.filter("split = 'test'")))
    n_train = data.filter("split = 'train'").count()
    return scores.select(F.lit(name).alias("model"), F.lit(n_train).cast("bigint").alias("n_train"),
                         F.col("n").alias("n_test"), "r2", "rmse")


def train_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest (200 trees, depth 15, all features per split) scored on the test rows."""
    return _test_scores(spark, base_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees (200 stages, depth 5, rate 0.1) scored on the test rows."""
    return _test_scores(spark, base_dir, "gradient_boosting")


def predict_actual_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows with the actual rate next to both models' predictions."""
    data = model_input(spark, base_dir)
    forest = _trained(spark, "random_forest", data)
    boosted = _trained(spark, "gradient_boosting", data)
    return boosted.transform(forest.transform(data.filter("split = 'test'"), "rf_prediction"), "gbt_prediction").select(
        "area_id", "year_month", F.col(TARGET).alias("actual"), "rf_prediction", "gbt_prediction")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity-based importances of the fitted forest, ranked (ties by name)."""
    model = _trained(spark, "random_forest", model_input(spark, base_dir))
    values = model.importances.tolist()
    rows = sorted(zip(FEATURES, values), key=lambda fv: (-fv[1], fv[0]))
    schema = "feature string, importance double, rank int"
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(rows)], schema)


def cross_validate_models(spark: SparkSession, base_dir: str, k: int = FOLDS) -> DataFrame:
    """Per model and contiguous fold, R-squared of a model fitted on the other folds.

    Growing trees takes many short Spark jobs, so all models are fitted at the same time.
    """
    folded = materialize(spark, with_folds(model_input(spark, base_dir), k), "cv_input")

    def score(name: str, fold: int) -> tuple:
        model = fit_model(name, folded.filter(F.col("fold") != fold))
        scores = regression_scores(model.transform(folded.filter(F.col("fold") == fold))).first()
        return name, fold, scores["n"], scores["r2"]

    runs = [(name, fold) for name in ("random_forest", "gradient_boosting") for fold in range(k)]
    with ThreadPoolExecutor(len(runs)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(score), *run) for run in runs]
        rows = [run.result() for run in started]
    return spark.createDataFrame(rows, "model string, fold int, n_eval bigint, r2 double")


# ------------------------------------------------------------------ clustering

def indicator_profile(mart: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """Per area mean of the indicators over its mart rows; incomplete areas dropped."""
    return (mart.groupBy("area_id", "area_name").agg(*[F.avg(c).alias(c) for c in columns])
            .na.drop(how="any", subset=list(columns)))


def area_indicator_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area mean of four indicators from the feature mart, complete areas only."""
    return indicator_profile(feature_mart(spark, base_dir))


def standardized(profile: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """(x - mean) / population std per column over all rows; 0.0 for a constant column.

    The means and deviations are one aggregate row, read as scalars and used as
    literals, so no join or single-partition window is needed.
    """
    stats = profile.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                        *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    out = []
    for c in columns:
        mean, std = stats[f"m_{c}"], stats[f"s_{c}"]
        if std is None or std == 0 or mean is None:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(std)).alias(c))
    return profile.select("area_id", *out)


def standardize_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area indicator profile scaled to zero mean and unit population variance."""
    return standardized(indicator_profile(feature_mart(spark, base_dir)))


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    points = standardized(indicator_profile(feature_mart(spark, base_dir)))
    vec = VectorAssembler(inputCols=PROFILE_COLUMNS, outputCol="features").transform(points)
    return materialize(spark, vec.select("area_id", "features"), "profile_points")


def fit_clusters(points: DataFrame, k: int):
    """k-means, run until the centres stay where they are."""
    model = KMeans(k=k, seed=42, maxIter=MAX_ITERATIONS, tol=1e-9, featuresCol="features",
                   predictionCol="cluster").fit(points)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(f"k-means with {k} clusters still moves after {MAX_ITERATIONS} iterations")
    return model


def sweep(spark: SparkSession, points: DataFrame, ks=range(2, 10)) -> DataFrame:
    """Silhouette for each number of clusters below the number of points.

    With squared Euclidean distance the silhouette follows from sums per cluster,
    so its cost grows linearly with the points.
    """
    measure = ClusteringEvaluator(featuresCol="features", predictionCol="cluster", distanceMeasure="squaredEuclidean")
    n = points.count()
    rows = [(k, measure.evaluate(fit_clusters(points, k).transform(points))) for k in ks if k < n]
    best = max(rows, key=lambda r: (r[1], -r[0]))[0] if rows else None
    return spark.createDataFrame([(k, s, k == best) for k, s in rows], "k int, silhouette double, is_best boolean")


def cluster_count_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means for k = 2..9 on standardized area profiles; silhouette per k, best k marked."""
    return sweep(spark, _points(spark, base_dir))


def assign_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every profiled area at the best k, stored in the shared folder.

    Fewer than three areas can't be compared in this way and form one cluster.
    """
    points = _points(spark, base_dir)
    best = sweep(spark, points).filter("is_best").first()
    clustered = fit_clusters(points, best["k"]).transform(points) if best else points.withColumn("cluster", F.lit(0))
    assigned = clustered.select("area_id", F.col("cluster").cast("int"))
    return materialize(spark, assigned, "cluster_assignment")


def area_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profiled area with its cluster at the best k."""
    names = area_dimension(as_tables(spark, base_dir)).select("area_id", "area_name")
    return assign_clusters(spark, base_dir).join(names, "area_id", "left").select("area_id", "area_name", "cluster")


def area_cluster_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cluster: size, mean and sample deviation of each indicator (NULL for a single member)."""
    joined = indicator_profile(feature_mart(spark, base_dir)).join(assign_clusters(spark, base_dir), "area_id")
    stats = []
    for c in PROFILE_COLUMNS:
        spread = F.when(F.count(F.lit(1)) > 1, F.stddev_samp(c))
        stats += [F.avg(c).alias(f"{c}_mean"), spread.alias(f"{c}_std")]
    return joined.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *stats)


def pca_projection(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Coordinates of each area on the first two principal components."""
    points = _points(spark, base_dir)
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(points)
    arr = model.transform(points).select("area_id", vector_to_array("pcs").alias("p"))
    return arr.select("area_id", F.col("p")[0].alias("pc1"), F.col("p")[1].alias("pc2"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the deterministic steps, over the raw tables.
_MART_CTE = (
    "age_s AS (SELECT area_id, year_month, sum(CASE WHEN age_group_id IN (1, 2) THEN employed_count END) "
    "AS youth_employed, sum(employed_count) AS age_total FROM age_fact GROUP BY 1, 2),\n"
    "edu_s AS (SELECT area_id, year_month, sum(CASE WHEN education_id = 4 THEN employed_count END) "
    "AS college_employed, sum(employed_count) AS edu_total FROM education_fact GROUP BY 1, 2),\n"
    "mart AS (SELECT s.area_id, d.area_name, s.year_month, s.unemployment_rate, p.total_pop, i.insured_count, "
    "i.new_insured, i.terminated_insured, CAST(a.youth_employed AS BIGINT) AS youth_employed, "
    "CAST(e.college_employed AS BIGINT) AS college_employed, "
    "CAST(s.labor_force AS DOUBLE) / NULLIF(p.total_pop, 0) AS labor_force_ratio, "
    "CAST(s.employed_persons AS DOUBLE) / NULLIF(p.total_pop, 0) AS employment_ratio, "
    "CAST(i.insured_count AS DOUBLE) / NULLIF(s.employed_persons, 0) AS insurance_coverage_rate, "
    "CAST(a.youth_employed AS DOUBLE) / NULLIF(a.age_total, 0) AS youth_employment_rate, "
    "CAST(e.college_employed AS DOUBLE) / NULLIF(e.edu_total, 0) AS college_employment_rate, "
    "CAST(i.new_insured + i.terminated_insured AS DOUBLE) / NULLIF(i.insured_count, 0) AS turnover_rate, "
    "CAST(substr(s.year_month, 1, 4) AS INTEGER) AS year, CAST(substr(s.year_month, 6, 2) AS INTEGER) AS month "
    "FROM survey_fact s JOIN dim_area d ON d.area_id = s.area_id "
    "JOIN population_fact p ON p.area_id = s.area_id AND p.year_month = s.year_month "
    "LEFT JOIN insurance_fact i ON i.area_id = s.area_id AND i.year_month = s.year_month "
    "LEFT JOIN age_s a ON a.area_id = s.area_id AND a.year_month = s.year_month "
    "LEFT JOIN edu_s e ON e.area_id = s.area_id AND e.year_month = s.year_month WHERE p.total_pop > 0)")
MART_SQL_HEAD = "WITH " + FACT_CTES_SQL + ",\n" + _MART_CTE
FEATURE_MART_SQL = MART_SQL_HEAD + "\nSELECT * FROM mart"

_SPLIT_CTE = (
    ",\nc AS (SELECT * FROM mart WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in [TARGET, *FEATURES]) + "),\n"
    "r AS (SELECT area_id, year_month, row_number() OVER (ORDER BY year_month, area_id) - 1 AS position, "
    "count(*) OVER () AS n FROM c),\n"
    "sp AS (SELECT area_id, year_month, CAST(position AS BIGINT) AS position, "
    "CASE WHEN position < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r)")
TEMPORAL_SPLIT_SQL = MART_SQL_HEAD + _SPLIT_CTE + "\nSELECT * FROM sp"
CONTIGUOUS_FOLDS_SQL = MART_SQL_HEAD + _SPLIT_CTE + (
    ",\ntr AS (SELECT *, count(*) OVER () AS m FROM sp WHERE split = 'train'),\n"
    "qr AS (SELECT *, m // 5 AS q, m % 5 AS rem FROM tr)\n"
    "SELECT area_id, year_month, CAST(CASE WHEN position < rem * (q + 1) THEN position // (q + 1) "
    "ELSE rem + (position - rem * (q + 1)) // q END AS INTEGER) AS fold FROM qr")

_PROFILE_CTE = (
    ",\nprof AS (SELECT area_id, area_name, " + ", ".join(f"avg({c}) AS {c}" for c in PROFILE_COLUMNS)
    + " FROM mart GROUP BY area_id, area_name HAVING "
    + " AND ".join(f"avg({c}) IS NOT NULL" for c in PROFILE_COLUMNS) + ")")
AREA_INDICATOR_PROFILE_SQL = MART_SQL_HEAD + _PROFILE_CTE + "\nSELECT * FROM prof"
STANDARDIZE_PROFILE_SQL = MART_SQL_HEAD + _PROFILE_CTE + "\nSELECT area_id, " + ", ".join(
    f"CASE WHEN coalesce(stddev_pop({c}) OVER (), 0) = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}" for c in PROFILE_COLUMNS) + " FROM prof"
