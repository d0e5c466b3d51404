"""Expressions for the two order identifier formats: the order system's code and the published id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order codes have the format BBB-SSS-N: business unit, store and order number.
CODE = "tc_purchase_orders_id"
CODE_UNIT = f"substr({CODE}, 1, 3)"
CODE_STORE = f"substr({CODE}, 5, 3)"
CODE_NUMBER = f"substr({CODE}, 9)"
CODE_IS_COMPLETE = f"length({CODE}) >= 8"

# Predicates for codes that are not store customer orders, keyed by their report label.
EXCLUDED_CODES = {
    "oc": f"{CODE_STORE} = 'OC-'",
    "simu": f"startswith({CODE_NUMBER}, 'SIMU')",
    "ls": f"startswith({CODE_NUMBER}, 'LS')",
}


def published_order_id() -> Column:
    """Store, number and ISO date joined by dashes, as in `380-90001-2021-06-15`; null if one is."""
    return F.expr("num_ett || '-' || string(num_cmd) || '-' || string(date_cre_cmd)")
