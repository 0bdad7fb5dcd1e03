"""Chance that a performing loan turns non-performing by its next observed month.

Examples are transitions in the staged history (a loan-month and the loan's
next observed month) whose earlier DPD is below 91; the label is whether the
later DPD reaches 91. Features of a loan-month use that month and earlier
months of the same loan only (one window over loans, no look-ahead). A
logistic regression is trained with Spark MLlib on all transitions whose later
month precedes the last `holdout_months` history months; those last months
are held out to measure ranking (area under the ROC curve, against prior DPD
alone) and calibration (mean score against the observed entry rate).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ladder
from ..functions.periods import months_between_labels
from ..operators.spread import spread_by
from ..workspace import written

FEATURES = (
    "dpd", "dpd_sq", "is_current", "is_sma0", "is_sma1", "is_sma2", "days_to_npa_sma2",
    "dpd_change", "max_dpd_so_far", "months_seen", "gap_months", "paid_ratio", "npa_before",
)

SCORES = "loan_id string, year_month string, npa_probability double"
QUALITY = """auc double, prior_dpd_auc double, mean_score double, entry_rate double, holdout_examples bigint,
    training_examples bigint, holdout_from string"""


@dataclass
class EntryModel:
    scores: DataFrame
    """loan_id, year_month, npa_probability for loans performing at their latest month."""
    quality: DataFrame
    """One row: held-out AUC, AUC of prior DPD alone, mean score, entry rate, example counts."""


def loan_month_features(history: DataFrame) -> DataFrame:
    """Per loan-month: features from that month and earlier, and the next observed month's DPD."""
    w = Window.partitionBy("loan_id").orderBy("year_month")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dpd = F.col("dpd").cast("double")
    paid = F.col("amount_paid") / F.col("emi_amount")
    f = (
        spread_by(history.select("loan_id", "year_month", "dpd", "amount_paid", "emi_amount"), "loan_id")
        .withColumn("_prev_month", F.lag("year_month").over(w))
        .withColumn("_prev_dpd", F.lag("dpd").over(w))
        .withColumn("next_month", F.lead("year_month").over(w))
        .withColumn("next_dpd", F.lead("dpd").over(w))
        .withColumn("max_dpd_so_far", F.max("dpd").over(upto).cast("double"))
        .withColumn("npa_before", F.max(F.when(ladder.is_npa("dpd"), 1.0).otherwise(0.0)).over(upto))
        .withColumn("months_seen", F.row_number().over(w).cast("double"))
    )
    return f.select(
        "loan_id", "year_month", "next_month", "next_dpd",
        dpd.alias("dpd"),
        (dpd * dpd / 100.0).alias("dpd_sq"),
        (F.col("dpd") == 0).cast("double").alias("is_current"),
        F.col("dpd").between(1, 30).cast("double").alias("is_sma0"),
        F.col("dpd").between(31, 60).cast("double").alias("is_sma1"),
        ladder.is_sma2("dpd").cast("double").alias("is_sma2"),
        F.when(ladder.is_sma2("dpd"), 90.0 - dpd).otherwise(0.0).alias("days_to_npa_sma2"),
        F.coalesce(dpd - F.col("_prev_dpd").cast("double"), F.lit(0.0)).alias("dpd_change"),
        "max_dpd_so_far", "months_seen",
        F.coalesce(months_between_labels("year_month", "_prev_month").cast("double"), F.lit(0.0)).alias("gap_months"),
        F.coalesce(F.when(F.col("emi_amount") > 0, F.least(F.greatest(paid, F.lit(-1.0)), F.lit(2.0))), F.lit(0.0)).alias("paid_ratio"),
        "npa_before",
    )


def npa_entry_model(history: DataFrame, holdout_months: int = 3, max_iter: int = 100) -> EntryModel:
    """Train on all but the last `holdout_months`, measure on those and score every performing loan.

    Without any earlier transition there is nothing to learn from, and no loan is scored.
    """
    feats = written(loan_month_features(history), "npa_entry_features")
    months = [r[0] for r in history.select("year_month").distinct().orderBy(F.col("year_month").desc()).limit(holdout_months).collect()]
    cutoff = min(months) if months else None
    examples = feats.filter(F.col("next_month").isNotNull() & (F.col("dpd") < ladder.NPA_DPD)).withColumn(
        "label", ladder.is_npa("next_dpd").cast("double")
    )
    train = examples.filter(F.col("next_month") < F.lit(cutoff))
    held = examples.filter(F.col("next_month") >= F.lit(cutoff))
    if train.isEmpty():
        spark = history.sparkSession
        return EntryModel(spark.createDataFrame([], SCORES), spark.createDataFrame([(None,) * 4 + (held.count(), 0, cutoff)], QUALITY))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=1e-4)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)

    def score(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("npa_probability", vector_to_array("probability")[1])

    scored_held = score(held)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored_held)
    base_auc = BinaryClassificationEvaluator(rawPredictionCol="dpd", labelCol="label").evaluate(held)
    stats = scored_held.agg(
        F.avg("npa_probability").alias("mean_score"),
        F.avg("label").alias("entry_rate"),
        F.count(F.lit(1)).alias("holdout_examples"),
    )
    quality = stats.select(
        F.lit(auc).alias("auc"), F.lit(base_auc).alias("prior_dpd_auc"), "mean_score", "entry_rate",
        "holdout_examples", F.lit(train.count()).alias("training_examples"), F.lit(cutoff).alias("holdout_from"),
    )
    latest = feats.filter(F.col("next_month").isNull() & F.col("dpd").between(0, 90))
    scores = score(latest).select("loan_id", "year_month", "npa_probability")
    return EntryModel(scores, quality)
