"""Learning from past listings with Spark ML.

Both models are Spark ML pipelines (hashing and a linear model), trained and
applied on the executors; nothing is collected. Features are built from the
stored columns only:

* category and condition, and for the price model the title's words, hashed
  into vectors of fixed width, so models never grow with the data;
* list price as log(1 + price), watchers and relist count.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellside.functions.status import normalize_status

TITLE_FEATURES = 1 << 12
CATEGORY_FEATURES = 1 << 10
INPUTS = ["f_category", "f_condition", "f_log_price", "f_watchers", "f_relists", "f_title"]


def _canonical_status() -> Column:
    return normalize_status(F.col("status"))


def features(listings: DataFrame) -> DataFrame:
    """Model inputs with NULLs filled: text as 'unknown', numbers as 0."""
    return listings.select(
        "*",
        F.coalesce(F.col("category"), F.lit("unknown")).alias("f_category"),
        F.coalesce(F.col("condition"), F.lit("unknown")).alias("f_condition"),
        F.log1p(F.greatest(F.coalesce(F.col("list_price").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("f_log_price"),
        F.coalesce(F.col("watchers"), F.lit(0)).cast("double").alias("f_watchers"),
        F.coalesce(F.col("relist_count"), F.lit(0)).cast("double").alias("f_relists"),
        F.coalesce(F.col("title"), F.lit("")).alias("f_title"),
        _canonical_status().alias("f_status"),
    )


def _categories() -> FeatureHasher:
    return FeatureHasher(inputCols=["f_category", "f_condition"], outputCol="h_categories", numFeatures=CATEGORY_FEATURES)


def sale_training_rows(listings: DataFrame) -> DataFrame:
    """Past listings with a known outcome: sold (or sold then returned) is 1, ended unsold is 0."""
    f = features(listings)
    return f.where(F.col("f_status").isin("sold", "returned", "archived")).select(
        *INPUTS, F.when(F.col("f_status").isin("sold", "returned"), 1.0).otherwise(0.0).alias("label")
    )


def fit_sale_model(train: DataFrame) -> PipelineModel:
    stages = [
        _categories(),
        VectorAssembler(inputCols=["h_categories", "f_log_price", "f_watchers", "f_relists"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train)


def score_live(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Sale probability of every live (listed) listing."""
    live = features(listings).where(F.col("f_status") == "listed")
    scored = model.transform(live)
    return scored.select(
        "id", "category", "condition", "list_price", "watchers", "relist_count",
        vector_to_array("probability")[1].alias("sale_probability"),
    )


def price_training_rows(listings: DataFrame) -> DataFrame:
    f = features(listings)
    return f.where((F.col("f_status") == "sold") & (F.col("sold_price") > 0)).select(
        *INPUTS, F.log1p(F.col("sold_price").cast("double")).alias("label")
    )


def fit_price_model(train: DataFrame) -> PipelineModel:
    stages = [
        _categories(),
        RegexTokenizer(inputCol="f_title", outputCol="t_words", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="t_words", outputCol="t_hash", numFeatures=TITLE_FEATURES),
        VectorAssembler(inputCols=["h_categories", "t_hash", "f_log_price"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages).fit(train)


def estimate_unsold(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Estimated sale price of every listing that has not sold."""
    unsold = features(listings).where(~F.col("f_status").isin("sold", "returned") | F.col("f_status").isNull())
    pred = model.transform(unsold)
    estimate = F.round(F.greatest(F.expm1(F.col("prediction")), F.lit(0.0)), 2).cast("decimal(18,2)")
    return pred.select("id", "category", "condition", "title", "list_price", estimate.alias("estimated_price"))
