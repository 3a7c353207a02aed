"""Predict which tags will soon be blocked for insufficient balance, so their owners can be warned."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import cached
from tagflow.functions.times import SECONDS_PER_DAY, instant, to_utc
from tagflow.operators.tables import drop_null_ids
from tagflow.sinks.tables import TableStore
from tagflow.sources.tables import load

HORIZON = timedelta(days=30)
TRAINING_PERIODS = 3
FEATURES = [
    "n_blocks",
    "n_recent_blocks",
    "n_records",
    "n_recent_records",
    "idle_days",
    "age_days",
]

_MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def balance_block_risk(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    moment: str = "2024-06-01",
) -> DataFrame:
    """Predict the probability of a balance block within 30 days for each tag unblocked as of ``moment``.

    The model is trained on earlier periods, saved, and reloaded for scoring. Records sent at or after
    ``moment`` do not affect ``risk``; they only determine the ``blocked_later`` label for evaluation.
    """
    tag_log = load(spark, data, "tag_log")
    as_of = to_utc(moment)
    model_path = TableStore(spark, output).add_version(
        "block_risk_model", train(tag_log, as_of).save
    )
    return score(GeneralizedLinearRegressionModel.load(model_path), tag_log, as_of)


def train(tag_log: DataFrame, as_of: datetime) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression on the periods ending at or before ``as_of``."""
    history_df = tag_log.where(F.col("sent_at") < instant(as_of))
    cutoffs = [as_of - HORIZON * period for period in range(1, TRAINING_PERIODS + 1)]
    examples_df = build_examples(history_df, cutoffs).select(
        F.col("blocked_later").cast("double"), *FEATURES
    )
    # Add one example per class with all-zero features, so the fit is defined even if the history lacks a class.
    prior_df = tag_log.sparkSession.range(2, numPartitions=1).select(
        "id", *[F.lit(0)] * len(FEATURES)
    )
    # Iteratively reweighted least squares (IRLS) needs only a few passes over the training data.
    estimator = GeneralizedLinearRegression(
        family="binomial",
        labelCol="blocked_later",
        predictionCol="risk",
        regParam=1e-3,
        tol=1e-3,
    )
    with cached(examples_df.union(prior_df)) as training_df:
        return estimator.fit(_with_feature_vector(training_df))


def score(
    model: GeneralizedLinearRegressionModel, tag_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the predicted risk and observed label for each tag that is unblocked at ``as_of``."""
    predictions_df = model.transform(
        _with_feature_vector(build_examples(tag_log, [as_of]))
    )
    # Round to hide floating-point differences caused by the order in which training summed the partitions.
    return predictions_df.select(
        "id", F.round("risk", 6).alias("risk"), "blocked_later"
    )


def build_examples(tag_log: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Build point-in-time features and the ``blocked_later`` label for tags that are unblocked at each cutoff."""
    is_upsert = ~F.col("is_delete")
    records_df = drop_null_ids(tag_log).select(
        "id", "log_offset", "sent_at", "is_delete", "bloqueio_saldo"
    )
    exploded_df = records_df.distinct().withColumn(
        "start", F.explode(F.array(*map(instant, cutoffs)))
    )
    exploded_df = exploded_df.withColumn(
        "ago", (F.unix_micros("start") - F.unix_micros("sent_at")) / _MICROS_PER_DAY
    )

    days_ago = F.col("ago")
    is_blocked = is_upsert & F.col("bloqueio_saldo").eqNullSafe(True)
    is_past = days_ago > 0
    is_recent = (days_ago > 0) & (days_ago <= HORIZON.days)
    is_unblocked = is_upsert & F.col("bloqueio_saldo").eqNullSafe(False)
    features: dict[str, Column] = {
        "n_blocks": F.count_if(is_past & is_blocked),
        "n_recent_blocks": F.count_if(is_recent & is_blocked),
        "n_records": F.count_if(is_past),
        "n_recent_records": F.count_if(is_recent),
        "idle_days": F.min(F.when(is_past, days_ago)),
        "age_days": F.max(days_ago),
    }
    return (
        exploded_df.where(days_ago > -HORIZON.days)
        .groupBy("id", "start")
        .agg(
            F.max_by(is_unblocked, F.when(is_past, F.col("log_offset"))).alias(
                "is_candidate"
            ),
            F.bool_or(~is_past & is_blocked).alias("blocked_later"),
            *[F.log1p(features[name]).alias(name) for name in FEATURES],
        )
        .where("is_candidate")
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)
