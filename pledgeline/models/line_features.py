"""Feature engineering for the delivery models: order-time features and outcomes per order line."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeline.columns import LINE, ORDER_KEY, ORDER_KEY_BY_NUMBER, all_not_null
from pledgeline.operators.groups import Groups, transform_by_group_size
from pledgeline.plans.facts import BOUGHT_TO_ORDER, with_deadlines
from pledgeline.sources.scratch import materialize

# Conflicting values across the rows of a line are resolved by taking the maximum.
ORDER_TIME_FEATURES = {
    "order_hour": "hour(created_at)",
    "channel": "canal_origine",
    "warehouse": "code_entrepot",
    "stock": "type_reservation",
    "bought": f"({BOUGHT_TO_ORDER}) IS TRUE",
    "supplier": f"if({BOUGHT_TO_ORDER}, num_foucom, NULL)",
    "contract_days": "delai_contractuel_expedition",
    "cutoff_on": "date_cutoff",
    "promised_on": "date_liv_initiale",
}
OUTCOMES = {
    "was_late": "(retard_non_annule > 0) IS TRUE",
    "was_cancelled": "(top_annulation = 1) IS TRUE",
    "delivered_on": "date(datetime_livraison)",
}

# Feature hashing avoids a pass to index the categories, and handles categories unseen in training.
NUM_HASHED_FEATURES = 2**14


def build_line_features(staging: DataFrame) -> DataFrame:
    """Return one row per complete line key, with its features, order-level aggregates and outcomes."""
    column_exprs = ORDER_TIME_FEATURES | OUTCOMES

    def aggregate_features(df: DataFrame, groups: Groups) -> DataFrame:
        lines = (
            groups.gather(df)
            .groupBy(*LINE)
            .agg(*(F.expr(f"max({name}) AS {name}") for name in column_exprs))
        )
        lines = groups.with_totals(
            lines, (*ORDER_KEY, "warehouse"), warehouse_purchases="count_if(bought)"
        )
        return groups.with_totals(
            lines, ORDER_KEY, order_lines="count(*)", order_purchases="count_if(bought)"
        )

    features_df = with_deadlines(staging.filter(all_not_null(LINE))).selectExpr(
        *LINE, *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    return materialize(
        transform_by_group_size(features_df, ORDER_KEY_BY_NUMBER, aggregate_features)
    )


def with_categories(lines: DataFrame, categories: Mapping[str, str]) -> DataFrame:
    """Add a string feature cross of each category's comma-separated SQL expressions, treating null as a value."""
    return lines.selectExpr(
        "*",
        *(f"string(struct({exprs})) AS {name}" for name, exprs in categories.items()),
    )


def fit_on_categories(
    train_df: DataFrame, categories: Mapping[str, str], estimator: Estimator
) -> PipelineModel:
    """Fit a linear estimator on hashed categorical features, using the `label` and `weight` columns.

    Lines with identical features and label are merged by summing their weights, which gives the same fit.
    The optimizer then iterates over the distinct combinations instead of all lines.
    """
    hasher = FeatureHasher(
        inputCols=list(categories),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    merged = (
        with_categories(train_df, categories)
        .groupBy(*categories, "label")
        .agg(F.sum("weight").alias("weight"))
    )
    return Pipeline(stages=[hasher, estimator]).fit(materialize(merged))
