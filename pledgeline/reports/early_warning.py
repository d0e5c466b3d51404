"""Early warning for open order lines that can no longer meet their promised delivery date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import LINE, LINE_NUMBER, ORDER_KEY_BY_NUMBER, all_not_null
from pledgeline.operators.groups import with_group_aggregates
from pledgeline.plans.business_days import CONTRACT_DAYS, read_calendar
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.sources.tables import read_table

# Lines of the same order that share this key ship together.
SHIPMENT_KEY = ("code_entrepot", "date_liv_initiale")

UNRELEASED = "date_generation_do IS NULL AND datetime_expedition IS NULL AND top_annulation IS DISTINCT FROM 1"


def promise_early_warning(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return unreleased lines projected to miss their promised date, with the blocking line, if any.

    A line is ready on the run date, unless its goods are expected later. A shipment is released once
    all its lines are ready, and delivery then takes the carrier's contractual number of business days.
    """
    is_open = f"{all_not_null((*LINE, 'code_entrepot'))} AND {UNRELEASED} AND date_liv_initiale >= {run.today}"
    receipt_eta = (
        "if(date_reception_entrepot IS NULL, date(date_livraison_entrepot_prevu), NULL)"
    )
    open_lines_df = (
        read_table(spark, source_dir, "staging_lines")
        .filter(is_open)
        .selectExpr(
            *LINE,
            *SHIPMENT_KEY,
            f"{CONTRACT_DAYS} AS days",
            f"greatest({receipt_eta}, {run.today}) AS ready",
        )
    )
    last_ready_line = f"min(struct(-unix_date(ready), {LINE_NUMBER} AS line, ready))"
    releases_df = with_group_aggregates(
        open_lines_df, (*ORDER_KEY_BY_NUMBER, *SHIPMENT_KEY), slowest=last_ready_line
    )
    forecast_df = releases_df.select(
        *LINE,
        *SHIPMENT_KEY,
        F.expr("slowest.ready AS release_date"),
        F.expr(
            f"if(slowest.ready > {run.today}, slowest.line, NULL) AS waits_for_line"
        ),
        read_calendar(spark, source_dir)
        .add_days("slowest.ready", "days")
        .alias("expected_delivery"),
    )
    return forecast_df.filter("date_liv_initiale < expected_delivery").distinct()
