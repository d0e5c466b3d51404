"""Suggest a promised lead time, in days, that meets a 90% service level.

A linear model predicts the expected days, and lines are bucketed by rounded prediction. The promise for
a bucket is the exact 90th percentile of its training lines' actual days, with the safety margin shrunk
towards the global margin for small buckets. All lines have equal weight.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import LINE
from pledgeline.models.line_features import (
    fit_on_categories,
    build_line_features,
    with_categories,
)
from pledgeline.operators.groups import join_lookup
from pledgeline.operators.ranking import histogram_quantile, with_cumulative_weight
from pledgeline.sources.scratch import new_scratch_path
from pledgeline.sources.tables import read_table

CATEGORIES = {
    "by_warehouse": "warehouse",
    "by_supplier": "supplier",
    "by_stock": "stock, least(warehouse_purchases, 4), least(order_purchases, 2)",
    "by_order_size": "int(log2(order_lines))",
    "by_contract": "contract_days",
    "by_order_time": "weekday(date_cre_cmd), order_hour div 6",
}

SERVICE_LEVEL_PERCENT = 90

# The global margin acts as a prior on each bucket's margin, with the weight of this many lines.
PRIOR_LINES = 50
ALL_CLASSES = -1

DEFAULT_PROMISE_DAYS = 0


def train_promise_days(history: DataFrame, model_dir: str) -> None:
    """Fit the regression and per-bucket safety margins on delivered lines, and save both to a new directory."""
    estimator = LinearRegression(
        weightCol="weight", regParam=1e-3, standardization=False, maxIter=30, tol=1e-4
    )
    model = fit_on_categories(
        history.selectExpr("*", "actual_days AS label", "1 AS weight"),
        CATEGORIES,
        estimator,
    )
    model.save(f"{model_dir}/regression")
    residual_counts = (
        _with_expected_days(history, model)
        .withColumn("overrun", F.expr("actual_days - expected_days"))
        .withColumn(
            "expected_days", F.expr(f"explode(array(expected_days, {ALL_CLASSES}))")
        )
        .groupBy("expected_days", "overrun")
        .agg(F.expr("count(*) AS n_lines"))
    )
    margins = (
        with_cumulative_weight(residual_counts, ["expected_days"], "overrun", "n_lines")
        .groupBy("expected_days")
        .agg(
            histogram_quantile("overrun", SERVICE_LEVEL_PERCENT).alias("margin"),
            F.sum("n_lines").alias("n_lines"),
        )
    )
    margins.write.parquet(f"{model_dir}/margins")


def suggest_promise_days(lines: DataFrame, model_dir: str) -> DataFrame:
    """Score the lines with the saved model, adding a `suggested_days` column."""
    margins = lines.sparkSession.read.parquet(f"{model_dir}/margins")
    global_margin = margins.filter(f"expected_days = {ALL_CLASSES}").first().margin
    smoothed_margin = f"int(rint((margin * n_lines + {global_margin * PRIOR_LINES}) / (n_lines + {PRIOR_LINES})))"
    predictions = _with_expected_days(
        lines, PipelineModel.load(f"{model_dir}/regression")
    )
    return join_lookup(predictions, margins, ["expected_days"], "left").selectExpr(
        *lines.columns,
        f"greatest(expected_days + coalesce({smoothed_margin}, {global_margin}), 0) AS suggested_days",
    )


def promise_days_model(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    split_on: date = date(2021, 12, 1),
) -> DataFrame:
    """Train on lines delivered before `split_on`, and suggest a promise for those created on or after it."""
    target = target or new_scratch_path(spark, "promise-days-model")
    actual_days = F.expr(
        "if(delivered_on >= date_cre_cmd, datediff(delivered_on, date_cre_cmd), NULL)"
    )
    lines = build_line_features(
        read_table(spark, source_dir, "staging_lines")
    ).withColumn("actual_days", actual_days)
    train_df = lines.filter(
        f"actual_days IS NOT NULL AND delivered_on < DATE'{split_on}'"
    )
    test_df = lines.filter(f"date_cre_cmd >= DATE'{split_on}'")
    if train_df.isEmpty():
        return test_df.select(
            *LINE, F.lit(DEFAULT_PROMISE_DAYS).alias("suggested_days"), "actual_days"
        )
    train_promise_days(train_df, target)
    return suggest_promise_days(test_df, target).select(
        *LINE, "suggested_days", "actual_days"
    )


def _with_expected_days(lines: DataFrame, model: PipelineModel) -> DataFrame:
    predictions = model.transform(with_categories(lines, CATEGORIES))
    return predictions.withColumn(
        "expected_days", F.expr("int(greatest(rint(prediction), 0))")
    )
