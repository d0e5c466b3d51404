"""Forecast the number of orders each warehouse will ship per business day.

Orders arrive every day but ship only on business days, so a day's load depends on its weekday and on
how many non-business days precede it. This baseline is fitted on the pooled history of all warehouses,
with recent days weighted more heavily, then scaled by each warehouse's recent share of the load.
"""

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import ORDER_KEY, all_not_null
from pledgeline.operators.groups import join_on
from pledgeline.plans.business_days import read_calendar
from pledgeline.sources.scratch import materialize
from pledgeline.sources.tables import read_table

# Exponential decay half-lives for the baseline fit and for each warehouse's share, respectively.
PATTERN_HALF_LIFE_DAYS = 182
HALF_LIFE_DAYS = 21


def daily_volumes(staging: DataFrame) -> DataFrame:
    """Count the distinct orders shipped per warehouse and date."""
    return (
        staging.filter(
            all_not_null((*ORDER_KEY, "code_entrepot", "datetime_expedition"))
        )
        .groupBy("code_entrepot", F.expr("date(datetime_expedition) AS ship_day"))
        .agg(F.count_distinct(*ORDER_KEY).alias("actual_orders"))
    )


def fit_baseline_loads(
    business_days: list[date], totals: Mapping[date, int], first_day: date
) -> dict[date, float]:
    """Estimate each business day's load by weighted least squares on the total volumes before `first_day`."""
    gap_days = [
        0,
        *(
            (day - previous).days - 1
            for previous, day in zip(business_days, business_days[1:])
        ),
    ]
    features = np.array(
        [
            [1, gap, *np.eye(5)[day.weekday()]]
            for day, gap in zip(business_days, gap_days)
        ]
    )
    first_shipment = min(totals, default=first_day)
    train_indices = [
        index
        for index, day in enumerate(business_days)
        if first_shipment <= day < first_day
    ]
    ages = np.array(
        [(first_day - business_days[index]).days for index in train_indices]
    )
    sqrt_weights = np.sqrt(0.5 ** (ages / PATTERN_HALF_LIFE_DAYS))
    volumes = np.array([totals.get(business_days[index], 0) for index in train_indices])
    coefficients = np.linalg.lstsq(
        features[train_indices] * sqrt_weights[:, None], volumes * sqrt_weights
    )[0]
    return dict(zip(business_days, np.maximum(features @ coefficients, 0).tolist()))


def warehouse_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2022, 3, 1),
    last_day: date = date(2022, 3, 30),
) -> DataFrame:
    """Return forecast and actual orders per warehouse and business day, training only on days before `first_day`."""
    volumes = materialize(daily_volumes(read_table(spark, source_dir, "staging_lines")))
    history = volumes.filter(f"ship_day < DATE'{first_day}'")
    totals = dict(history.groupBy("ship_day").sum("actual_orders").collect())
    # Start the calendar early enough to count the non-business days before the first shipment.
    start_date = min(totals, default=first_day) - timedelta(weeks=4)
    loads = fit_baseline_loads(
        read_calendar(spark, source_dir).open_days(start_date, last_day),
        totals,
        first_day,
    )

    recent_load = sum(
        load * 0.5 ** ((first_day - day).days / HALF_LIFE_DAYS)
        for day, load in loads.items()
        if day < first_day
    )
    recent_orders = f"sum(actual_orders * pow(0.5, datediff(DATE'{first_day}', ship_day) / {HALF_LIFE_DAYS}))"
    future_loads = ", ".join(
        f"DATE'{day}', {load}D" for day, load in loads.items() if day >= first_day
    )
    forecasts = (
        history.groupBy("code_entrepot")
        .agg(
            F.expr(f"coalesce(try_divide({recent_orders}, {recent_load}D), 0) AS share")
        )
        .selectExpr(
            "code_entrepot",
            "share",
            f"explode(CAST(map({future_loads}) AS MAP<DATE, DOUBLE>)) AS (ship_day, load)",
        )
    )
    return join_on(
        forecasts, volumes, ("code_entrepot", "ship_day"), "left"
    ).selectExpr(
        "code_entrepot",
        "ship_day",
        "share * load AS forecast_orders",
        "coalesce(actual_orders, 0) AS actual_orders",
    )
