"""Linear regression model that predicts the next bill.

The estimate shown in messages assumes that only the expiring credits change. This model also learns how
much of a started or expired promotion is reflected in the bill, and how far a bill reverts after a one-off
charge.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_repeat, avg, col, count, lit

from billherald.functions.money import median_of
from billherald.operators.bills import (
    CHANGE_KINDS,
    promotion_changes,
    with_promotion_changes,
)
from billherald.session import materialize

# One feature per promotion change type, plus the previous bill's offsets from the median and minimum bills.
FEATURE_COUNT = len(CHANGE_KINDS) + 2

# Noise floor for the sample weights: noise scales with bill size, but levels off below roughly this amount.
_SMALL_BILL = 100.0


def build_examples(bills: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build one example per bill with a previous bill. ``inputs`` uses only data known before the cycle date."""
    enriched = with_promotion_changes(
        bills, promotion_changes(transactions), known_beforehand=True
    )
    previous = col("previous_balance")
    median = median_of("earlier_levels")
    features = (
        *CHANGE_KINDS,
        median - previous,
        array_min("earlier_levels") - previous,
    )
    return enriched.filter("previous_date IS NOT NULL").select(
        "acct_id",
        "cycle_date",
        "previous_balance",
        col("balance").alias("actual_balance"),
        "newest",
        array(*features).alias("inputs"),
        F.pow(_SMALL_BILL / (_SMALL_BILL + F.abs(median)), 2).alias("weight"),
    )


def fit(examples: DataFrame) -> LinearRegressionModel:
    """Fit the change from the previous bill by weighted least squares, in one pass over the examples.

    An all-zero example is added so that, with an empty training set, the model predicts the previous balance.
    """
    labelled = examples.selectExpr(
        "inputs", "double(actual_balance - previous_balance) AS label", "weight"
    )
    zero_row = examples.sparkSession.range(1).select(
        array_repeat(lit(0.0), FEATURE_COUNT), lit(0.0), lit(1.0)
    )
    regression = LinearRegression(
        solver="normal", weightCol="weight", fitIntercept=False, regParam=1e-3
    )
    return regression.fit(
        labelled.union(zero_row).withColumn("features", array_to_vector("inputs"))
    )


def predict(model: LinearRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_balance``, rounded to the nearest cent."""
    changes = model.transform(df.withColumn("features", array_to_vector("inputs")))
    predicted = F.round(col("previous_balance") + col("prediction"), 2)
    return changes.withColumn("predicted_balance", predicted).drop(
        "features", "prediction"
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a baseline that predicts the previous balance."""
    actual = col("actual_balance").cast("double")
    return predictions.agg(
        count("*").alias("bill_count"),
        avg(F.abs(actual - col("predicted_balance"))).alias("model_mean_abs_error"),
        avg(F.abs(actual - col("previous_balance"))).alias("previous_mean_abs_error"),
    )


def train_and_evaluate(
    bills: DataFrame, transactions: DataFrame, output_dir: str
) -> DataFrame:
    """Train with each account's latest bill held out, then predict those bills with the saved model.

    Writes the model to ``<output_dir>/model`` and the holdout metrics to ``<output_dir>/quality``.
    """
    examples = materialize(build_examples(bills, transactions), "bill-examples")
    fit(examples.filter("NOT newest")).save(f"{output_dir}/model")
    predictions = predict(
        LinearRegressionModel.load(f"{output_dir}/model"), examples.filter("newest")
    )
    evaluate_predictions(predictions).write.json(f"{output_dir}/quality")
    return predictions.select(
        "acct_id",
        "cycle_date",
        "previous_balance",
        "actual_balance",
        "predicted_balance",
    )
