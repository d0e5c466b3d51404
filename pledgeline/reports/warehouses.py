"""Warehouse reports on backlogs, incidents and FIFO violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import ORDER_KEY, ROW_ID_COLUMNS, all_not_null
from pledgeline.operators.distinct import ROW_DIGEST, row_digest
from pledgeline.operators.groups import join_salted
from pledgeline.operators.intervals import daily_open_totals
from pledgeline.operators.ranking import top_n_per_group
from pledgeline.operators.sequences import min_over_later_times
from pledgeline.plans.business_days import read_calendar
from pledgeline.plans.facts import NOT_CANCELLED, distinct_lines, with_deadlines
from pledgeline.plans.rules import missed_cutoff
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.sources.schemas import STAGING_COLUMNS
from pledgeline.sources.tables import read_table

LANE_KEY = ("code_entrepot", "nom_transporteur_agg")


def fifo_overtaken_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return distinct lines that missed their cutoff, flagging those that shipped after a later-released line.

    Lines are compared within the same warehouse and carrier. A line is overtaken if and only if the earliest
    ship time among later releases precedes its own, which avoids a pairwise comparison.
    """
    released_col = "datetime_generation_do"
    shipped_col = "datetime_expedition"
    shipments_df = read_table(spark, source_dir, "staging_lines").filter(
        all_not_null((*LANE_KEY, released_col, shipped_col))
    )
    later_releases_df = min_over_later_times(
        shipments_df, LANE_KEY, released_col, shipped_col, "first_rival"
    )
    missed_cutoff_df = (
        with_deadlines(shipments_df)
        .filter(missed_cutoff())
        .select(
            *ROW_ID_COLUMNS,
            *LANE_KEY,
            released_col,
            shipped_col,
            row_digest(STAGING_COLUMNS),
        )
    )
    is_overtaken = f"(first_rival < {shipped_col}) IS TRUE"
    return (
        join_salted(missed_cutoff_df, later_releases_df, (released_col, *LANE_KEY))
        .distinct()
        .selectExpr(
            "*",
            f"{is_overtaken} AS overtaken",
            f"if({is_overtaken}, first_rival, NULL) AS first_overtaken_at",
        )
        .drop(released_col, "first_rival", ROW_DIGEST)
    )


def overdue_backlog_daily(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the number of overdue, undelivered lines and their total days overdue per warehouse and business day."""
    ever_overdue_df = read_table(spark, source_dir, "staging_lines").filter(
        f"{NOT_CANCELLED} AND (datetime_livraison IS NULL OR datediff(date(datetime_livraison), date_liv_initiale) > 1)"
    )
    backlog_df = daily_open_totals(
        distinct_lines(
            ever_overdue_df, "code_entrepot", "date_liv_initiale", "datetime_livraison"
        ),
        ["code_entrepot"],
        opens="date_add(date_liv_initiale, 1)",
        closes="date(datetime_livraison)",
        last_day=run.clock.date(),
        promise_days="unix_date(date_liv_initiale)",
    )
    return backlog_df.filter(
        read_calendar(spark, source_dir).is_business_day("day")
    ).selectExpr(
        "code_entrepot",
        "day AS backlog_day",
        "n_open AS overdue_rows",
        "n_open * unix_date(day) - promise_days AS overdue_days",
    )


def warehouse_incident_spells(
    spark: SparkSession, source_dir: str, baseline_days: int = 28, alarm_factor: int = 2
) -> DataFrame:
    """Find streaks of cutoff days on which a warehouse's miss rate exceeded `alarm_factor` times its rolling baseline.

    Window functions run on one row per warehouse and day. Rates are compared by cross-multiplication, so
    a day exactly at the threshold is not flagged as an incident.
    """
    shipments_df = with_deadlines(
        read_table(spark, source_dir, "staging_lines")
    ).filter(all_not_null(("code_entrepot", "datetime_expedition", "cutoff_at")))
    daily_df = (
        distinct_lines(
            shipments_df,
            "code_entrepot",
            "date_cutoff",
            F.expr(f"{missed_cutoff()} AS missed"),
        )
        .groupBy("code_entrepot", "date_cutoff")
        .agg(F.expr("count(*) AS n_rows"), F.expr("count_if(missed) AS missed_rows"))
        .withColumn("day_number", F.unix_date("date_cutoff"))
    )
    window_spec = "PARTITION BY code_entrepot ORDER BY day_number"
    baseline_window = f"OVER ({window_spec} RANGE BETWEEN {baseline_days:d} PRECEDING AND 1 PRECEDING)"
    is_incident = (
        f"CAST(missed_rows AS DECIMAL(18)) * sum(n_rows) {baseline_window}"
        f" > CAST({alarm_factor:d} * n_rows AS DECIMAL(18)) * sum(missed_rows) {baseline_window}"
    )
    return (
        daily_df.withColumn("bad", F.expr(f"({is_incident}) IS TRUE"))
        .withColumn(
            "good_days_so_far", F.expr(f"count_if(NOT bad) OVER ({window_spec})")
        )
        .filter("bad")
        .groupBy("code_entrepot", "good_days_so_far")
        .agg(
            F.min("date_cutoff").alias("first_day"),
            F.max("date_cutoff").alias("last_day"),
            F.count("*").alias("n_days"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("missed_rows").alias("missed_rows"),
        )
        .drop("good_days_so_far")
    )


def top_late_articles(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Return the top `places` articles by late order count for each warehouse and promise quarter."""
    group_keys = ("code_entrepot", "promise_quarter")
    articles_df = (
        read_table(spark, source_dir, "staging_lines")
        .filter(
            all_not_null((*ORDER_KEY, "num_art", "code_entrepot", "date_liv_initiale"))
        )
        .withColumn("promise_quarter", F.trunc("date_liv_initiale", "quarter"))
        .groupBy(*group_keys, "num_art", *ORDER_KEY)
        .agg(F.expr("max(retard_non_annule) > 0 AS late"))
        .groupBy(*group_keys, "num_art")
        .agg(F.expr("count_if(late) AS late_orders"), F.expr("count(*) AS n_orders"))
        .filter("late_orders > 0")
    )
    ranked_df = top_n_per_group(
        articles_df, group_keys, "late_orders DESC, num_art", places, "place"
    )
    return ranked_df.select(*group_keys, "place", "num_art", "late_orders", "n_orders")
