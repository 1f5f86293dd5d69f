"""Feature building and model fitting on Spark ML.

Fitting runs as distributed Spark jobs (L-BFGS gradients and k-means
steps are tree-aggregated across partitions); scoring is a projection
of every row. Features are native column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmarts.schemas import LOST_STAGE, WON_STAGE

SEED = 17
MISSING = "(missing)"  # category of an empty or missing text feature
HASHED_FEATURES = 1 << 14


def signed_log(c: Column | str) -> Column:
    """sign(x) * ln(1 + |x|), 0 for NULL: compresses money and counts spanning decades."""
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.signum(x) * F.log1p(F.abs(x)), F.lit(0.0)).cast("double")


def win_label(stage: str = "stage") -> Column:
    """1 for a won deal, 0 for a lost one, NULL for an open one (exact stage text)."""
    s = F.col(stage)
    return F.when(s == WON_STAGE, 1.0).when(s == LOST_STAGE, 0.0)


def deal_features(deals: DataFrame) -> DataFrame:
    """Numeric and categorical features from a deal's own columns (never its stage)."""
    product = F.trim(F.element_at(F.split(F.col("deal_name"), " - "), -1))
    domain = F.lower(F.trim(F.element_at(F.split(F.col("customer_email"), "@"), -1)))

    def category(c: Column) -> Column:
        return F.when((c.isNull()) | (c == ""), F.lit(MISSING)).otherwise(c)

    return deals.select(
        "*",
        signed_log(F.col("amount").cast("double")).alias("f_amount"),
        F.col("amount").isNull().cast("double").alias("f_amount_missing"),
        F.coalesce(F.month("close_date"), F.lit(0)).cast("double").alias("f_close_month"),
        category(F.lower(F.trim("deal_owner"))).alias("c_owner"),
        category(product).alias("c_product"),
        category(domain).alias("c_domain"),
    )


def classifier(numeric: Sequence[str], categorical: Sequence[str], reg: float = 0.01) -> Pipeline:
    """Hashed categories plus scaled numerics into a logistic regression on ``label``.

    Categories share ``HASHED_FEATURES`` places, so the model's size doesn't
    depend on how many reps, products or domains there are.
    """
    stages = [
        VectorAssembler(inputCols=list(numeric), outputCol="_numeric"),
        StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True),
    ]
    if categorical:
        stages.append(FeatureHasher(inputCols=list(categorical), outputCol="_hashed", numFeatures=HASHED_FEATURES))
    stages.append(VectorAssembler(inputCols=["_scaled", *["_hashed"] * bool(categorical)], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=100))
    return Pipeline(stages=stages)


def positive_probability(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with ``name``: the model's probability of label 1."""
    scored = model.transform(rows)
    return scored.withColumn(name, vector_to_array(F.col("probability"))[1].cast("double"))


def clusterer(features: Sequence[str], k: int) -> Pipeline:
    """Standardized features into k-means (k-means|| initialization)."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED, maxIter=50),
        ]
    )


def linear_trend(history: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Least-squares line y = intercept + slope * x per group, from five partial sums.

    One ``groupBy`` computes n, sums of x, y, x*x and x*y; a group with one
    point (or all x equal) gets slope 0 and its mean as intercept.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    sums = history.groupBy(group).agg(
        F.count("*").alias("n"),
        F.sum(xd).alias("sx"),
        F.sum(yd).alias("sy"),
        F.sum(xd * xd).alias("sxx"),
        F.sum(xd * yd).alias("sxy"),
        F.max(xd).alias("last_x"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    return sums.select(
        group,
        F.col("n").alias("points"),
        "last_x",
        slope.alias("slope"),
        ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"),
    )
