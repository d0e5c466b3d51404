"""Derived columns computed from a single staging row.

Rules and reports reference these columns by name, so each is defined only once. Spark prunes any
that a job does not use.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import ROW_ID_COLUMNS
from pledgeline.functions.times import (
    combine_date_time,
    hour_boundaries,
    minute_boundaries,
)
from pledgeline.operators.distinct import select_distinct_rows
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.sources.schemas import STAGING_COLUMNS
from pledgeline.sources.tables import read_table

BOUGHT_TO_ORDER = "type_reservation = 'PO (stock futur)'"
NOT_CANCELLED = "top_annulation IS DISTINCT FROM 1"

LATE_SUPPLY_FLAGS = (
    "third_party_warehouse",
    "planned_past_promise",
    "received_late",
    "unblocked_late",
    "released_late",
)

# Sentinel values for null dates, chosen so that goods never planned or never received count as late.
NEVER_PLANNED = "DATE'2000-01-01'"
NEVER_RECEIVED = "DATE'2099-01-01'"


def distinct_lines(staging: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate rows on all staging columns and select `columns`."""
    return select_distinct_rows(staging, STAGING_COLUMNS, *columns)


def with_deadlines(staging: DataFrame) -> DataFrame:
    """Add the order creation and shipping cutoff timestamps, each built from a date and a time string."""
    return staging.withColumns(
        {
            "created_at": combine_date_time("date_cre_cmd", "heure_cre_cmd"),
            "cutoff_at": combine_date_time("date_cutoff", "heure_cutoff"),
        }
    )


def with_line_facts(staging: DataFrame, run: Run) -> DataFrame:
    """Add each line's creation and cutoff timestamps, stage durations and late-supply flags."""
    allocated_at = f"coalesce(datetime_creation_allocation, {run.now})"
    planned_on = f"coalesce(date(date_livraison_entrepot_prevu), {NEVER_PLANNED})"
    days_behind_plan = f"datediff(coalesce(date(date_reception_entrepot), {NEVER_RECEIVED}), {planned_on})"
    return with_deadlines(staging).withColumns(
        {
            "allocation_hours": hour_boundaries("created_at", allocated_at),
            "payment_minutes": minute_boundaries("date_valid_cmd", allocated_at),
            "preparation_wait_hours": hour_boundaries(
                "datetime_generation_do", "datetime_preparation_started"
            ),
            "cutoff_overrun_minutes": minute_boundaries(
                "cutoff_at", "datetime_expedition"
            ),
            "bought_to_order": F.expr(BOUGHT_TO_ORDER),
            "third_party_warehouse": F.expr("categorie_entrepot = 'Autres'"),
            "planned_past_promise": F.expr(f"{planned_on} >= date_liv_initiale"),
            "received_late": F.expr(f"{days_behind_plan} > 0"),
            "unblocked_late": F.expr(
                f"cod_blocage IS NOT NULL AND {days_behind_plan} + coalesce(nb_jour_blocage, 0L) > 0"
            ),
            "released_late": F.expr("cause_retard_generation_do = 1"),
        }
    )


def stage_durations(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each distinct line's creation and cutoff timestamps and the stage durations used by the rules."""
    return distinct_lines(
        with_line_facts(read_table(spark, source_dir, "staging_lines"), run),
        *ROW_ID_COLUMNS,
        "created_at",
        "cutoff_at",
        "allocation_hours",
        "payment_minutes",
        "preparation_wait_hours",
        "cutoff_overrun_minutes",
    )
