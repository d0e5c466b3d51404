"""Late delivery rates by promised lead time and public holiday exposure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import all_not_null
from pledgeline.functions.calendar import register_sql_function
from pledgeline.operators.intervals import daily_open_totals
from pledgeline.plans.business_days import read_calendar
from pledgeline.plans.facts import NOT_CANCELLED, distinct_lines
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.sources.tables import read_table

# Pre-aggregate so business days are computed once per date pair rather than once per line.
PROMISED_LEAD_TIMES = """
    WITH date_pairs AS (
        SELECT type_reservation, date_cre_cmd, date_liv_initiale, count(*) AS n_rows, count_if(late) AS late_rows
        FROM {promises}
        GROUP BY ALL
    ), counted AS (
        SELECT *, business_days_between(
            date_cre_cmd, date_liv_initiale, (SELECT collect_set(jour_ferie) FROM {holidays})) AS promised_days
        FROM date_pairs
    )
    SELECT type_reservation, promised_days, sum(n_rows) AS n_rows, sum(late_rows) AS late_rows,
           sum(late_rows) / sum(n_rows) AS late_share
    FROM counted
    GROUP BY type_reservation, promised_days
"""


def promised_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the late line rate per reservation type and promised business days, to identify unrealistic lead times."""
    register_sql_function(spark)
    holidays_df = read_table(spark, source_dir, "public_holidays")
    return spark.sql(
        PROMISED_LEAD_TIMES,
        promises=_read_promised_lines(spark, source_dir),
        holidays=holidays_df,
    )


def holiday_exposure(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count total and late lines whose promised lead time spans each past weekday holiday, per warehouse."""
    daily_open_df = daily_open_totals(
        _read_promised_lines(spark, source_dir),
        ["code_entrepot"],
        opens="date_cre_cmd",
        closes="date_liv_initiale",
        last_day=run.clock.date(),
        late_rows="int(late)",
    )
    exposure_df = daily_open_df.filter("weekday(day) < 5").filter(
        ~read_calendar(spark, source_dir).is_business_day("day")
    )
    return exposure_df.selectExpr(
        "code_entrepot",
        "day AS holiday",
        "n_open AS n_rows",
        "late_rows",
        "late_rows / n_open AS late_share",
    )


def _read_promised_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the distinct uncancelled lines that have both an order date and a promised delivery date."""
    date_columns = ("date_cre_cmd", "date_liv_initiale")
    promised_df = read_table(spark, source_dir, "staging_lines").filter(
        f"{all_not_null(date_columns)} AND {NOT_CANCELLED}"
    )
    is_late = F.expr("(retard_non_annule > 0) IS TRUE AS late")
    return distinct_lines(
        promised_df, "code_entrepot", "type_reservation", *date_columns, is_late
    )
