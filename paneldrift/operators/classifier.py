"""A boosted-tree drift classifier on MLlib, with its time-ordered split and class weights."""

from __future__ import annotations

import json
import math

from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneldrift.schema import FEATURES
from paneldrift.session import run_dir
from paneldrift.sources.sinks import write_table

# Rows per range partition when numbering rows in a global order.
ROWS_PER_RANGE = 1_000_000


def ordered_positions(df: DataFrame, order: list[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """1-based position of each row in the total order ``order`` (which must be unique).

    Rows are range-partitioned, sorted and numbered within partitions, and written once: a second
    evaluation would draw other range bounds. Each partition's numbers are then shifted by the row
    counts of the partitions before it, a table with one row per partition.
    """
    spark = df.sparkSession
    parts = max(1, math.ceil(df.count() / rows_per_range))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    path = run_dir(spark, "ordered-rows") + "/rows"
    write_table(ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    ), path)
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    return rows.join(offsets, "_pid").withColumn("position", (F.col("_offset") + F.col("_local") + 1).cast("long")).drop(
        "_pid", "_local", "_offset"
    )


def ordered_split(df: DataFrame, frac: float = 0.8, order: tuple[str, ...] = ("date", "ticker")) -> DataFrame:
    """The first ``floor(frac * n)`` rows in ``order`` are 'train', the rest 'validation'."""
    n = df.count()
    cut = math.floor(frac * n)
    pos = ordered_positions(df, list(order))
    return pos.withColumn("split", F.when(F.col("position") <= cut, F.lit("train")).otherwise(F.lit("validation")))


def class_weights(train: DataFrame, label: str = "drift_label") -> DataFrame:
    """``n_neg / (n_pos + 1)`` for positive rows, 1 for the others."""
    counts = train.agg(
        F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")
    ).first()
    positive_weight = counts["neg"] / (counts["pos"] + 1)
    w = F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))
    return train.withColumn("weight", w)


def assembler(features: list[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features_vec", handleInvalid="skip")


def fit_classifier(
    rows: DataFrame,
    features: list[str] = FEATURES,
    label: str = "drift_label",
    weight: str = "weight",
    validation: str = "is_validation",
    max_iter: int = 300,
    max_depth: int = 6,
    step_size: float = 0.05,
    subsampling_rate: float = 0.8,
    feature_subset: str = "0.8",
    seed: int = 42,
    patience: int = 20,
) -> GBTClassificationModel:
    """Boosted trees on train rows, kept up to the round with the least validation loss.

    Rounds after ``patience`` rounds without a lower loss do not count.
    """
    data = assembler(features).transform(
        rows.select(
            *[F.col(f).cast("double").alias(f) for f in features],
            F.col(label).cast("double").alias("label"),
            F.col(weight).cast("double").alias("weight"),
            F.col(validation).cast("boolean").alias("is_validation"),
        )
    )
    gbt = GBTClassifier(
        featuresCol="features_vec",
        labelCol="label",
        weightCol="weight",
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        subsamplingRate=subsampling_rate,
        featureSubsetStrategy=feature_subset,
        seed=seed,
    )
    train, held_out = data.where("not is_validation"), data.where("is_validation")
    model = gbt.fit(train)
    if held_out.isEmpty():
        return model
    return first_rounds(model, best_round(model.evaluateEachIteration(held_out), patience))


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model as it was after its first ``rounds`` rounds: later ones add trees and change no earlier tree."""
    java = model._java_obj
    gateway = SparkContext._active_spark_context._gateway
    trees = gateway.new_array(gateway.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    for i in range(rounds):
        trees[i], weights[i] = java.trees()[i], java.treeWeights()[i]
    cut = gateway.jvm.org.apache.spark.ml.classification.GBTClassificationModel(java.uid(), trees, weights)
    return model._copyValues(GBTClassificationModel(cut))


def best_round(losses: list[float], patience: int) -> int:
    """1-based round of the least loss before ``patience`` rounds in a row brought no lower one."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            break
    return best + 1


def predict(model: GBTClassificationModel, df: DataFrame, features: list[str] = FEATURES, keep=("ticker", "date", "period", "drift_label")) -> DataFrame:
    """Probability of class 1 per row and ``prediction = probability > 0.5``."""
    scored = model.transform(assembler(features).transform(df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])))
    prob = vector_to_array("probability")[1]
    return scored.select(*keep, prob.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def feature_importance(spark, model: GBTClassificationModel, features: list[str] = FEATURES) -> DataFrame:
    """Normalised importance per feature, ascending (all 0 when the model has no splits)."""
    imp = model.featureImportances.toArray() if model.getNumTrees else []
    values = [float(imp[i]) if i < len(imp) else 0.0 for i in range(len(features))]
    total = sum(values)
    norm = [v / total if total > 0 else 0.0 for v in values]
    df = spark.createDataFrame(list(zip(features, norm)), "feature string, importance double")
    return df.orderBy("importance", "feature")


def save_classifier(spark, model: GBTClassificationModel, path: str, features: list[str] = FEATURES) -> None:
    """Save the model with its feature order beside it."""
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(list(features)),)], "features string").write.mode("overwrite").json(f"{path}/features")


def load_classifier(spark, path: str) -> tuple[GBTClassificationModel, list[str]]:
    model = GBTClassificationModel.load(f"{path}/model")
    feats = json.loads(spark.read.json(f"{path}/features").first()["features"])
    return model, feats
