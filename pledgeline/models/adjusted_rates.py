"""Late rates of warehouses, carriers and suppliers, each adjusted for the effects of the other two factors.

This is a ridge regression with one effect per factor level, solved from counts. Each row has one supplier, so
supplier effects follow directly from the effects of the *hubs* (warehouses and carriers).
Eliminating them leaves a linear system in the hub effects alone. With few hubs it is solved directly.
With many, as when the carrier is free text, it is solved by conjugate gradients with vectors held as DataFrames.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import all_not_null
from pledgeline.operators.groups import GroupSizes, join_lookup
from pledgeline.plans.facts import distinct_lines
from pledgeline.sources.scratch import materialize
from pledgeline.sources.tables import read_table

HUB_KEY = ["factor", "member_id"]
_UNPIVOT_HUBS_SQL = (
    "stack(2, 'warehouse', warehouse, 'carrier', carrier) AS (factor, member_id)"
)

# Up to this many hubs, the system matrix is small enough to collect to the driver.
MAX_DENSE_HUBS = 100

# The conjugate gradient solver stops when every preconditioned residual is smaller than this.
TOLERANCE = 1e-13


def adjusted_late_rates(
    spark: SparkSession, source_dir: str, shrinkage: float = 20.0
) -> DataFrame:
    """Compute the raw and adjusted late rate of every warehouse, carrier and supplier.

    `shrinkage` is the L2 penalty and must be positive. It acts as a zero-effect prior worth that many rows.
    """
    if shrinkage <= 0:
        raise ValueError("without shrinkage the effects are not unique")
    cells = materialize(
        _count_late_rows(read_table(spark, source_dir, "staging_lines"))
    )
    sum_exprs = (F.sum("n_rows").alias("n_rows"), F.sum("late").alias("late"))
    hubs = materialize(
        cells.selectExpr(_UNPIVOT_HUBS_SQL, "n_rows", "late")
        .groupBy(HUB_KEY)
        .agg(*sum_exprs)
    )
    n_hubs, mean = hubs.selectExpr(
        "count(*)", "coalesce(sum(late) / sum(n_rows), 0)"
    ).first()

    system = _HubNormalEquations(cells, hubs, n_hubs, mean, shrinkage)
    effects = (
        system.solved_directly()
        if n_hubs <= MAX_DENSE_HUBS
        else system.solved_iteratively()
    )
    # Each cell appears twice, once per hub effect, so the counts are halved.
    suppliers = (
        system.at_cells(effects)
        .groupBy(
            F.lit("supplier").alias("factor"), F.expr("string(supplier) AS member_id")
        )
        .agg(*sum_exprs, F.expr("sum(n_rows * effect) AS explained"))
        .withColumns({"n_rows": F.expr("n_rows div 2"), "late": F.expr("late div 2")})
        .withColumn(
            "effect",
            F.expr(f"(late - n_rows * {mean}D - explained) / (n_rows + {shrinkage}D)"),
        )
    )
    return (
        hubs.join(effects, HUB_KEY)
        .unionByName(suppliers.drop("explained"))
        .selectExpr(
            *HUB_KEY,
            "n_rows",
            "late / n_rows AS raw_rate",
            f"{mean}D + effect AS adjusted_rate",
        )
    )


def _count_late_rows(staging: DataFrame) -> DataFrame:
    """Count distinct shipped rows, total and late, per (warehouse, carrier, supplier) cell."""
    factor_cols = {
        "warehouse": "code_entrepot",
        "carrier": "nom_transporteur_agg",
        "supplier": "num_foucom",
    }
    shipped = staging.filter(
        all_not_null((*factor_cols.values(), "datetime_expedition"))
    )
    return (
        distinct_lines(shipped, *factor_cols.values(), "retard_non_annule")
        .groupBy(*(F.col(column).alias(name) for name, column in factor_cols.items()))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(retard_non_annule > 0) AS late"),
        )
    )


class _HubNormalEquations:
    """The normal equations for the hub effects after eliminating the supplier effects.

    Vectors are stored in long format: the hub key, a `vector` index, and that vector's `value` for the hub.
    """

    def __init__(
        self,
        cells: DataFrame,
        hubs: DataFrame,
        n_hubs: int,
        mean: float,
        shrinkage: float,
    ):
        self._cells = cells
        self._hubs = hubs
        self._n_hubs = n_hubs
        self._shrinkage = shrinkage
        exposures = cells.selectExpr(_UNPIVOT_HUBS_SQL, "supplier", "n_rows").groupBy(
            *HUB_KEY, "supplier"
        )
        self._suppliers = GroupSizes(cells, ["supplier"])
        self._exposures = self._suppliers.apply(
            exposures.agg(F.sum("n_rows").alias("n_rows")),
            lambda df, groups: groups.with_totals(
                df, ["supplier"], twice_supplier_rows="sum(n_rows)"
            ),
        )
        self._observed = self._left_to_hubs(
            cells.selectExpr("*", "-1L AS vector", f"late - n_rows * {mean}D AS value")
        )

    def at_cells(self, hub_values: DataFrame) -> DataFrame:
        """Join each cell to `hub_values` twice: once on its warehouse and once on its carrier."""
        return join_lookup(
            self._cells.selectExpr("*", _UNPIVOT_HUBS_SQL),
            hub_values,
            HUB_KEY,
            most_rows=self._n_hubs,
        )

    def solved_directly(self) -> DataFrame:
        """Build the dense matrix by multiplying all unit vectors at once, and solve the system on the driver."""
        spark = self._cells.sparkSession
        hubs = self._hubs.select(HUB_KEY).toArrow()
        unit_vectors = spark.createDataFrame(
            hubs.append_column("vector", pa.array(range(len(hubs)), pa.int64()))
        )
        terms = self._times(unit_vectors.withColumn("value", F.lit(1.0))).unionByName(
            self._observed
        )
        hub_index = {
            tuple(hub.values()): index for index, hub in enumerate(hubs.to_pylist())
        }
        augmented_matrix = np.zeros((len(hubs), len(hubs) + 1))
        for factor, member_id, vector, value in (
            terms.groupBy(*HUB_KEY, "vector").sum("value").collect()
        ):
            augmented_matrix[hub_index[factor, member_id], vector] = value
        effects = np.linalg.solve(augmented_matrix[:, :-1], augmented_matrix[:, -1])
        return spark.createDataFrame(hubs.append_column("effect", pa.array(effects)))

    def solved_iteratively(self) -> DataFrame:
        """Solve by conjugate gradients, preconditioned by hub row counts. Each iteration collects five scalars."""
        residuals = self._observed.groupBy(HUB_KEY).agg(
            F.sum("value").alias("residual")
        )
        state = self._hubs.join(residuals, HUB_KEY).selectExpr(
            *HUB_KEY,
            f"n_rows + {self._shrinkage}D AS scale",
            "0D AS effect",
            "residual",
            "residual / scale AS value",
        )
        while True:
            products = self._times(
                state.selectExpr(*HUB_KEY, "0L AS vector", "value")
            ).groupBy(HUB_KEY)
            state = materialize(
                state.join(products.agg(F.sum("value").alias("product")), HUB_KEY)
            )
            max_residual, residual_norm_sq, curvature, cross_term, product_norm_sq = (
                state.selectExpr(
                    "max(abs(residual) / scale)",
                    "sum(residual * residual / scale)",
                    "sum(value * product)",
                    "sum(residual * product / scale)",
                    "sum(product * product / scale)",
                ).first()
            )
            if max_residual < TOLERANCE:
                return state.select(*HUB_KEY, "effect")
            alpha = residual_norm_sq / curvature
            beta = (
                residual_norm_sq - 2 * alpha * cross_term + alpha**2 * product_norm_sq
            ) / residual_norm_sq
            residual = F.col("residual") - alpha * F.col("product")
            state = state.select(
                *HUB_KEY,
                "scale",
                (F.col("effect") + alpha * F.col("value")).alias("effect"),
                residual.alias("residual"),
                (residual / F.col("scale") + beta * F.col("value")).alias("value"),
            )

    def _times(self, vectors: DataFrame) -> DataFrame:
        """Multiply the system matrix by each vector. The caller must sum the returned terms by hub and vector."""
        cell_values = self.at_cells(vectors).withColumn(
            "value", F.expr("n_rows * value")
        )
        return self._left_to_hubs(cell_values).unionByName(
            vectors.withColumn("value", self._shrinkage * F.col("value"))
        )

    def _left_to_hubs(self, cell_values: DataFrame) -> DataFrame:
        """Convert each cell's `value` to per-hub terms, subtracting each supplier's regularized mean."""
        supplier_totals = cell_values.groupBy("supplier", "vector").agg(
            F.sum("value").alias("value")
        )
        joined = self._suppliers.join(self._exposures, supplier_totals, ["supplier"])
        correction = (
            f"-value * n_rows / (twice_supplier_rows / 2 + {self._shrinkage}D) AS value"
        )
        return cell_values.selectExpr(_UNPIVOT_HUBS_SQL, "vector", "value").union(
            joined.selectExpr(*HUB_KEY, "vector", correction)
        )
