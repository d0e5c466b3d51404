"""Cluster suppliers by lead time, reliability and blocked stock."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import all_not_null
from pledgeline.plans.facts import BOUGHT_TO_ORDER, distinct_lines
from pledgeline.sources.scratch import checkpoint_rows
from pledgeline.sources.tables import read_table

# Each expression is averaged over a supplier's receipts.
MEASURES = {
    "lead_days": "datediff(date(date_reception_entrepot), date_cre_cmd)",
    "late_share": "int(date(date_reception_entrepot) > date(date_livraison_entrepot_prevu))",
    "blocked_share": "int(cod_blocage IS NOT NULL)",
}
MIN_RECEIPTS = 5

# K-means can converge to a poor local optimum. Try up to MAX_STARTS seeds while a cluster is empty or
# the within-cluster share of the total variance exceeds ACCEPTED_SPREAD.
MAX_STARTS = 5
ACCEPTED_SPREAD = 0.58


def build_supplier_profiles(staging: DataFrame) -> DataFrame:
    """Compute the measures for each supplier with enough completed receipts of goods bought to order."""
    required_cols = (
        "num_foucom",
        "date_cre_cmd",
        "date_livraison_entrepot_prevu",
        "date_reception_entrepot",
    )
    receipts = distinct_lines(
        staging.filter(f"{BOUGHT_TO_ORDER} AND {all_not_null(required_cols)}"),
        "num_foucom",
        *(F.expr(f"{expr} AS {name}") for name, expr in MEASURES.items()),
    )
    profiles = receipts.groupBy("num_foucom").agg(
        F.count("*").alias("receipts"), *(F.avg(name).alias(name) for name in MEASURES)
    )
    return profiles.filter(f"receipts >= {MIN_RECEIPTS}").drop("receipts")


def supplier_segments(
    spark: SparkSession, source_dir: str, segments: int = 4
) -> DataFrame:
    """Return each supplier's measures and k-means segment, clustering on measures scaled to unit variance."""
    profiles = checkpoint_rows(
        build_supplier_profiles(read_table(spark, source_dir, "staging_lines"))
    )
    n_suppliers, *stddevs = profiles.selectExpr(
        "count(*)",
        *(
            f"if(min({name}) < max({name}), stddev_pop({name}), NULL)"
            for name in MEASURES
        ),
    ).first()
    scaled = [F.col(name) / stddev for name, stddev in zip(MEASURES, stddevs) if stddev]
    if not scaled:
        return profiles.withColumn("segment", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    return (
        _fit_best_kmeans(points, segments, total_spread=n_suppliers * len(scaled))
        .transform(points)
        .drop("features")
    )


def _fit_best_kmeans(
    points: DataFrame, segments: int, total_spread: float
) -> KMeansModel:
    candidates = []
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=segments,
            seed=seed,
            initSteps=2 + seed,
            maxIter=200,
            predictionCol="segment",
        )
        model = kmeans.fit(points)
        n_empty_clusters = segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        cost_ratio = model.summary.trainingCost / total_spread
        if not n_empty_clusters and cost_ratio <= ACCEPTED_SPREAD:
            return model
        candidates.append((n_empty_clusters, cost_ratio, seed, model))
    return min(candidates)[-1]
