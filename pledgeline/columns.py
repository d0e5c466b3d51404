"""Key columns shared across jobs.

None of these keys is unique in the source tables: every column is nullable and rows may be duplicated.
"""

ORDER_KEY = ("num_ett", "num_cmd", "date_cre_cmd")
LINE_NUMBER = "customer_order_line_number"
LINE = (*ORDER_KEY, LINE_NUMBER)

# Order key with the most selective column first, which is the cheapest to sort on.
ORDER_KEY_BY_NUMBER = ("num_cmd", "num_ett", "date_cre_cmd")

# Sort key for stored tables. Most changes affect recent orders, so sorting by date confines them to a few files.
ORDER_KEY_BY_DATE = ("date_cre_cmd", "num_cmd", "num_ett")

# Order, article and container: the grain at which evidence is shared between rows.
PACKED_ARTICLE_KEY = (*ORDER_KEY, "num_art", "id_unique_contenant")

# Columns included in row-level reports to trace a result back to its staging row.
ROW_ID_COLUMNS = (*LINE, "num_art", "id_unique_contenant")


def all_not_null(columns: tuple[str, ...]) -> str:
    """Return a SQL predicate that is true when all `columns` are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"
