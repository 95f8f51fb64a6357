"""Models over the employee records, trained and applied with Spark MLlib.

* rating imputation: predict a missing previous-year rating from the other extract attributes,
  as an alternative to filling it with 0;
* employee segments: cluster current employees by age, service, trainings and training score.

Training is distributed (MLlib estimators work on partitioned DataFrames); fitted models are
saved under the checkpoint root so a run can be inspected and reused.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, \
    VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.plans.workforce import current_employees
from tablewright.session import new_work_dir
from tablewright.sources.tables import read_table

log = logging.getLogger(__name__)

CATEGORICAL = ["department", "region", "education", "gender", "recruitment_channel"]
NUMERIC = ["no_of_trainings", "age", "length_of_service", "kpis_met_80", "awards_won",
           "avg_training_score"]


def _features_pipeline() -> list:
    """Categoricals (NULL and blank each as their own level) one-hot encoded; numerics with
    NULL or NaN replaced by the training median; all assembled into one vector."""
    indexers = [StringIndexer(inputCol=f"{c}_cat", outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    imputer = Imputer(inputCols=[f"{c}_num" for c in NUMERIC],
                      outputCols=[f"{c}_imp" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL]
                                + [f"{c}_imp" for c in NUMERIC], outputCol="features")
    return [*indexers, encoder, imputer, assembler]


def _prepare(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.when(F.col(c).isNull(), F.lit("(missing)"))
               .when(F.trim(F.col(c)) == "", F.lit("(blank)")).otherwise(F.col(c))
               .alias(f"{c}_cat") for c in CATEGORICAL],
        *[F.col(c).cast("double").alias(f"{c}_num") for c in NUMERIC])


# A task of the fit holds the encoded rows of its partition.
PARTITION_ROWS = 200_000


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions of about ``PARTITION_ROWS``, whatever files they come from.

    A row's values decide on its partition, so the same rows always give the same model.
    """
    return rows.repartition(max(1, -(-rows.count() // PARTITION_ROWS)), *map(col, rows.columns))


@dataclass
class RatingModel:
    model: PipelineModel
    held_out_accuracy: float
    majority_share: float
    path: str


def fit_rating_model(records: DataFrame, model_path: str, seed: int = 7) -> RatingModel:
    """Fit the rating classifier on rated rows (1..5), holding out a fifth to report accuracy
    next to the held-out share of the most frequent rating. Reproducible for a given seed.
    The fitted pipeline is saved at ``model_path`` and the report beside it
    (``<model_path>-metrics``)."""
    rated = _prepare(_dealt(records.where(F.col("previous_year_rating").between(1, 5)))) \
        .withColumn("label", (F.col("previous_year_rating") - 1).cast("double")) \
        .persist(StorageLevel.DISK_ONLY)
    train, held_out = rated.randomSplit([0.8, 0.2], seed=seed)
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=20,
                                    maxDepth=6, seed=seed)
    model = Pipeline(stages=[*_features_pipeline(), forest]).fit(train)
    scored = model.transform(held_out)
    accuracy = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy") \
        .evaluate(scored)
    shares = held_out.groupBy("label").count().agg(
        (F.max("count") / F.sum("count")).alias("share")).first()
    majority = float(shares["share"] or 0.0)
    rated.unpersist()
    model.write().overwrite().save(model_path)
    spark = records.sparkSession
    (spark.createDataFrame([(float(accuracy), majority, seed)],
                           "held_out_accuracy double, majority_share double, seed int")
     .write.mode("overwrite").json(f"{model_path}-metrics"))
    log.info("rating model: held-out accuracy %.4f, majority share %.4f", accuracy, majority)
    return RatingModel(model, accuracy, majority, model_path)


def predict_missing_ratings(model: PipelineModel, records: DataFrame) -> DataFrame:
    """A predicted rating (1..5) for every row whose rating is NULL, copies included."""
    missing = _prepare(records.where(F.col("previous_year_rating").isNull()))
    return model.transform(missing).select(
        "employee_id", "department", "extract_date", "loaded_at",
        (F.col("prediction") + 1).cast("int").alias("predicted_rating"))


def rating_imputation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted ratings for every record row whose rating is missing, from a freshly fitted
    model."""
    records = read_table(spark, tables_dir, "employee_records")
    fitted = fit_rating_model(records, new_work_dir(spark, "rating-model"))
    return predict_missing_ratings(fitted.model, records)


SEGMENT_FEATURES = ["age", "length_of_service", "no_of_trainings", "avg_training_score"]


def employee_segments(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 11) \
        -> DataFrame:
    """Cluster current employees into ``k`` segments on standardised age, length of service,
    trainings and training score (missing values take the median)."""
    pop = current_employees(spark, tables_dir).select("employee_id", "department",
                                                      *SEGMENT_FEATURES)
    prepared = pop.select("*", *[F.col(c).cast("double").alias(f"{c}_num")
                                 for c in SEGMENT_FEATURES])
    stages = [Imputer(inputCols=[f"{c}_num" for c in SEGMENT_FEATURES],
                      outputCols=[f"{c}_imp" for c in SEGMENT_FEATURES], strategy="median"),
              VectorAssembler(inputCols=[f"{c}_imp" for c in SEGMENT_FEATURES],
                              outputCol="raw_features"),
              StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
              KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")]
    model = Pipeline(stages=stages).fit(prepared)
    model.write().overwrite().save(new_work_dir(spark, "segment-model"))
    return model.transform(prepared).select("employee_id", "department", *SEGMENT_FEATURES,
                                            F.col("segment").cast("int").alias("segment"))
