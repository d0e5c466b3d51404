"""Predict, at order time, the probability that a line will miss its promised delivery date."""

from datetime import date
from math import inf

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import LINE
from pledgeline.functions.calendar import BusinessCalendar
from pledgeline.models.line_features import (
    fit_on_categories,
    build_line_features,
    with_categories,
)
from pledgeline.sources.scratch import new_scratch_path
from pledgeline.sources.tables import read_table

_TIME_TO_CUTOFF = (
    "if(days_to_cutoff < 6, days_to_cutoff, least(days_to_cutoff div 3 * 3, 30))"
)

CATEGORIES = {
    "by_warehouse": "warehouse",
    "by_channel": "channel",
    "by_supplier": "supplier",
    "by_stock": "stock, least(warehouse_purchases, 3)",
    "by_time_to_cutoff": f"bought, warehouse_purchases > 0, {_TIME_TO_CUTOFF}",
    "by_time_for_carrier": "greatest(least(days_after_cutoff - contract_days, 3), -3)",
    "by_contract": "contract_days",
    "by_order_time": "weekday(date_cre_cmd), order_hour div 6",
    "by_season": "month(cutoff_on)",
}

# Keep predicted probabilities strictly between 0 and 1, since neither outcome is ever certain.
MIN_RISK = 1e-6
DEFAULT_RISK = 0.5


def train_late_risk(
    history: DataFrame, model_dir: str, max_order_weight: float = inf
) -> None:
    """Fit a logistic regression on labeled lines, and save it to a new directory.

    By default every line has weight 1. Outcomes within an order are correlated, so a few huge orders can
    dominate the fit; `max_order_weight` caps the total weight of each order's lines.
    """
    weight = F.least(F.lit(1.0), max_order_weight / F.col("order_lines"))
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, standardization=False, maxIter=30, tol=1e-4
    )
    train_df = _with_slack(history).withColumns(
        {"label": F.expr("double(was_late)"), "weight": weight}
    )
    fit_on_categories(train_df, CATEGORIES, estimator).save(model_dir)


def score_late_risk(lines: DataFrame, model_dir: str) -> DataFrame:
    """Score the lines with the saved model, adding a `late_risk` column."""
    scored = PipelineModel.load(model_dir).transform(
        with_categories(_with_slack(lines), CATEGORIES)
    )
    risk = MIN_RISK + (1 - 2 * MIN_RISK) * vector_to_array("probability")[1]
    return scored.select(*lines.columns, risk.alias("late_risk"))


def late_risk_model(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    split_on: date = date(2021, 12, 1),
    max_order_weight: float = inf,
) -> DataFrame:
    """Train on lines promised before `split_on`, and score those created and promised on or after it."""
    target = target or new_scratch_path(spark, "late-risk-model")
    lines = build_line_features(read_table(spark, source_dir, "staging_lines")).filter(
        "NOT was_cancelled"
    )
    train_df = lines.filter(f"promised_on < DATE'{split_on}'")
    test_df = lines.filter(
        f"promised_on >= DATE'{split_on}' AND date_cre_cmd >= DATE'{split_on}'"
    )
    if train_df.isEmpty():
        return test_df.select(*LINE, F.lit(DEFAULT_RISK).alias("late_risk"), "was_late")
    train_late_risk(train_df, target, max_order_weight)
    return score_late_risk(test_df, target).select(*LINE, "late_risk", "was_late")


def _with_slack(lines: DataFrame) -> DataFrame:
    calendar = BusinessCalendar()
    return lines.withColumns(
        {
            "days_to_cutoff": calendar.days_between("date_cre_cmd", "cutoff_on"),
            "days_after_cutoff": calendar.days_between("cutoff_on", "promised_on"),
        }
    )
