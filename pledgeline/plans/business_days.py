"""Lead times and due dates of order lines in business days."""

from pyspark.sql import DataFrame, SparkSession

from pledgeline.columns import ROW_ID_COLUMNS
from pledgeline.functions.calendar import BusinessCalendar, register_sql_function
from pledgeline.plans.facts import distinct_lines
from pledgeline.sources.tables import read_table

# A longer contractual lead time is treated as a data error and yields a null due date.
MAX_CONTRACT_DAYS = 1000
CONTRACT_DAYS = f"if(delai_contractuel_expedition <= {MAX_CONTRACT_DAYS}, delai_contractuel_expedition, NULL)"


def read_calendar(spark: SparkSession, source_dir: str) -> BusinessCalendar:
    """Build the business calendar from the `public_holidays` source table."""
    return BusinessCalendar.from_table(read_table(spark, source_dir, "public_holidays"))


def business_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the business days from order to promised date and from promised date to delivery, per staging row.

    Also registers the calculation in the session as the SQL function `business_days_between`, so that
    ad hoc SQL queries agree with these figures.
    """
    register_sql_function(spark)
    calendar = read_calendar(spark, source_dir)
    return read_table(spark, source_dir, "staging_lines").select(
        *ROW_ID_COLUMNS,
        "date_liv_initiale",
        "datetime_livraison",
        calendar.days_between("date_cre_cmd", "date_liv_initiale").alias(
            "promised_days"
        ),
        calendar.days_between("date_liv_initiale", "date(datetime_livraison)").alias(
            "overdue_days"
        ),
    )


def contract_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each released line's due date under the carrier's contract, and whether it was delivered on time."""
    released_lines = read_table(spark, source_dir, "staging_lines").filter(
        "datetime_generation_do IS NOT NULL"
    )
    due_date = read_calendar(spark, source_dir).add_days(
        "date(datetime_generation_do)", CONTRACT_DAYS
    )
    output_cols = (
        *ROW_ID_COLUMNS,
        "datetime_generation_do",
        "delai_contractuel_expedition",
    )
    return (
        distinct_lines(released_lines, *output_cols, "datetime_livraison")
        .withColumn("due_date", due_date)
        .selectExpr(
            *output_cols,
            "due_date",
            "date(datetime_livraison) <= due_date AS delivered_in_time",
        )
    )
