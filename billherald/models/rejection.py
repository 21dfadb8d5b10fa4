"""Predict the probability that the notification service rejects a message, given its channel and address."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    floor,
    lit,
    lower,
    sort_array,
    struct,
    substring,
    substring_index,
    try_divide,
    when,
)

from billherald.functions.messages import EMAIL
from billherald.functions.text import is_email
from billherald.operators.sending import DELIVERED, REJECTED
from billherald.session import materialize

FEATURE_COLUMNS = ["moc", "address_form", "network"]

# Number of histogram bins used to compute ROC AUC without sorting the individual scores.
_SCORE_BINS = 10_000


def with_address_features(messages: DataFrame) -> DataFrame:
    """Add each address's format category and, if it is well formed, its email domain or area code."""
    address = col("address")
    is_email_channel = col("moc") == EMAIL
    is_well_formed = when(is_email_channel, is_email(address)).otherwise(
        address.rlike(r"\A[0-9]{10}\z")
    )
    is_placeholder = address.rlike(r"\A(.)\1*+\z")
    network = when(
        is_email_channel, lower(substring_index(address, "@", -1))
    ).otherwise(substring(address, 1, 3))
    return messages.withColumns(
        {
            "address_form": when(is_placeholder, "placeholder")
            .when(is_well_formed, "well formed")
            .otherwise("malformed"),
            "network": when(is_well_formed, network),
        }
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed features, so unseen domains need no vocabulary entry.

    Identical examples are aggregated first, so the solver iterates over weighted rows instead of messages. A
    pseudocount of 0.5 per class is added as a prior, so the model can be fitted even if a class never occurs.
    """
    observed = examples.groupBy(
        *FEATURE_COLUMNS, col("rejected").cast("double").alias("label")
    ).count()
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS count"
    )
    counts = materialize(
        observed.unionByName(prior, allowMissingColumns=True), "traits"
    )
    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=2**14
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=1e-4,
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(counts)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``rejection_probability`` to a DataFrame that already has the feature columns."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("rejection_probability")
    )


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC (ties count as half), the mean predicted probability and the observed rejection rate."""
    bins = scored.groupBy(
        floor(col("rejection_probability") * _SCORE_BINS).alias("step")
    ).agg(
        count_if("rejected").cast("double").alias("rejected"),
        count_if(~col("rejected")).cast("double").alias("delivered"),
        F.sum("rejection_probability").alias("scores"),
    )
    concordant_pairs = aggregate(
        sort_array(collect_list(struct("step", "rejected", "delivered"))),
        struct(lit(0.0).alias("below"), lit(0.0).alias("pairs")),
        lambda acc, score_bin: struct(
            (acc.below + score_bin.delivered).alias("below"),
            (
                acc.pairs + score_bin.rejected * (acc.below + score_bin.delivered / 2)
            ).alias("pairs"),
        ),
    ).pairs
    message_count = F.sum("rejected") + F.sum("delivered")
    return bins.agg(
        message_count.cast("bigint").alias("message_count"),
        (F.sum("rejected") / message_count).alias("rejected_share"),
        (F.sum("scores") / message_count).alias("mean_probability"),
        try_divide(concordant_pairs, F.sum("rejected") * F.sum("delivered")).alias(
            "area_under_roc"
        ),
    )


def train_and_evaluate(
    results: DataFrame, holdout_start: datetime, output_dir: str
) -> DataFrame:
    """Train on delivered and rejected messages enqueued before ``holdout_start``, and score the rest.

    Saves the model to ``<output_dir>/model``, reloads it for scoring and writes metrics to ``<output_dir>/quality``.
    """
    featurized = with_address_features(
        results.filter(col("result").isin(DELIVERED, REJECTED))
    )
    labelled = featurized.select(
        "transaction_id",
        "enqueued_ts",
        *FEATURE_COLUMNS,
        (col("result") == REJECTED).alias("rejected"),
    )
    examples = materialize(labelled, "delivery-examples")
    is_holdout = col("enqueued_ts") >= holdout_start
    fit(examples.filter(~is_holdout)).save(f"{output_dir}/model")
    scored = score(
        PipelineModel.load(f"{output_dir}/model"), examples.filter(is_holdout)
    )
    evaluate_predictions(scored).write.json(f"{output_dir}/quality")
    return scored.select("transaction_id", "moc", "rejected", "rejection_probability")
