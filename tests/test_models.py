"""Validate models against held-out outcomes or a closed-form solution."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from pledgeline.columns import LINE
from pledgeline.models import adjusted_rates
from pledgeline.models.late_risk import late_risk_model
from pledgeline.models.promise_days import promise_days_model
from pledgeline.models.supplier_segments import MEASURES, supplier_segments
from pledgeline.models.volume_forecast import warehouse_volume_forecast
from pledgeline.stated_sql import load_reference_sql
from tests.awkward_rows import BOUGHT
from tests.support import assert_same_rows, connect_duckdb, write_sources
from tests.test_promise_job import make_line

LINES_SQL = """
    SELECT num_ett, num_cmd, date_cre_cmd, customer_order_line_number,
        max(date_liv_initiale) AS promised, max(datetime_livraison)::DATE AS delivered,
        bool_or(retard_non_annule > 0) IS TRUE AS late, bool_or(top_annulation = 1) IS TRUE AS cancelled,
        if(delivered >= date_cre_cmd, delivered - date_cre_cmd, NULL) AS days
    FROM staging_lines
    WHERE num_ett || num_cmd || date_cre_cmd || customer_order_line_number IS NOT NULL
    GROUP BY 1, 2, 3, 4
"""
LINE_KEY = ", ".join(LINE)


@pytest.fixture(scope="module")
def large(sample_data):
    return str(sample_data / "sf0.1")


def connect_with_predictions(source_dir, predictions_df):
    """Return a DuckDB connection with the source order lines as `lines` and the predictions as `scored`."""
    conn = connect_duckdb(source_dir)
    conn.execute(f"CREATE TABLE lines AS {LINES_SQL}")
    conn.register("scored", predictions_df.toArrow())
    return conn


def log_loss(labels, probabilities):
    return -np.mean(np.where(labels, np.log(probabilities), np.log(1 - probabilities)))


def pinball_loss(actual, predicted):
    return np.mean(np.maximum(0.9 * (actual - predicted), 0.1 * (predicted - actual)))


def test_late_risk_outperforms_base_rate_on_holdout(spark, large, tmp_path):
    conn = connect_with_predictions(
        large, late_risk_model(spark, large, f"{tmp_path}/model")
    )
    holdout_filter = (
        "NOT cancelled AND date_cre_cmd >= '2021-12-01' AND promised >= '2021-12-01'"
    )
    assert_same_rows(
        conn.sql(f"SELECT {LINE_KEY}, was_late FROM scored").fetchall(),
        conn.sql(
            f"SELECT {LINE_KEY}, late FROM lines WHERE {holdout_filter}"
        ).fetchall(),
    )
    base_rate = (
        conn.sql("FROM lines WHERE NOT cancelled AND promised < '2021-12-01'")
        .df()
        .late.mean()
    )
    holdout = conn.sql(
        f"FROM scored JOIN lines USING ({LINE_KEY}) WHERE promised < '2022-03-31'"
    ).df()
    is_late = holdout.late.to_numpy()
    roc_auc = (holdout.late_risk.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (
        ~is_late
    ).sum()
    assert roc_auc >= 0.6
    assert log_loss(is_late, holdout.late_risk) < log_loss(is_late, base_rate)
    assert (tmp_path / "model" / "metadata").exists()


def test_suggested_days_cover_90_percent_of_deliveries(spark, large):
    conn = connect_with_predictions(large, promise_days_model(spark, large))
    assert_same_rows(
        conn.sql(f"SELECT {LINE_KEY}, actual_days FROM scored").fetchall(),
        conn.sql(
            f"SELECT {LINE_KEY}, days FROM lines WHERE date_cre_cmd >= '2021-12-01'"
        ).fetchall(),
    )
    baseline = (
        conn.sql("FROM lines WHERE delivered < '2021-12-01'").df().days.quantile(0.9)
    )
    holdout = conn.sql(
        "FROM scored WHERE date_cre_cmd < '2022-02-01' AND actual_days IS NOT NULL"
    ).df()
    assert 0.85 <= (holdout.actual_days <= holdout.suggested_days).mean() <= 0.95
    assert pinball_loss(
        holdout.actual_days, holdout.suggested_days
    ) <= 0.8 * pinball_loss(holdout.actual_days, baseline)


def test_suggested_days_maintain_coverage_for_large_slow_orders(spark, tmp_path):
    def make_order(order_id, day, line_count, lead_days):
        delivered_at = datetime(day.year, day.month, day.day) + timedelta(
            lead_days + order_id % 10
        )
        return [
            make_line(order_id, n, date_cre_cmd=day, datetime_livraison=delivered_at)
            for n in range(line_count)
        ]

    orders = [
        make_order(order_id, day, *((100, 500) if order_id < 10 else (1, 5)))
        for day in (date(2020, 1, 6), date(2021, 12, 6))
        for order_id in range(2000)
    ]
    predictions_df = promise_days_model(
        spark,
        write_sources(tmp_path, staging_lines=[row for rows in orders for row in rows]),
    )
    coverage_df = (
        predictions_df.selectExpr(
            "num_cmd < 10 AS large", "int(actual_days <= suggested_days) AS kept"
        )
        .groupBy("large")
        .avg()
    )
    assert [0.85 <= coverage <= 0.95 for _, coverage in coverage_df.collect()] == [
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("model", "score", "valid"),
    [
        (late_risk_model, "late_risk", "late_risk > 0 AND late_risk < 1"),
        (promise_days_model, "suggested_days", "suggested_days >= 0"),
    ],
)
def test_scores_are_valid_on_edge_cases_and_have_no_target_leakage(
    spark, awkward_sources, tmp_path, model, score, valid
):
    conn = connect_duckdb(awkward_sources)
    conn.execute(
        """UPDATE staging_lines SET retard_non_annule = 0, datetime_expedition = NULL, datetime_livraison = NULL
           WHERE date_cre_cmd >= '2021-12-01'"""
    )
    masked_sources = write_sources(
        tmp_path, staging_lines=conn.sql("FROM staging_lines").to_arrow_table()
    )
    scores_df, masked_scores_df = (
        model(spark, path).select(*LINE, score)
        for path in (awkward_sources, masked_sources)
    )
    assert scores_df.count() == scores_df.where(valid).count() > 0
    assert {row[:-1]: row[-1] for row in scores_df.collect()} == pytest.approx(
        {row[:-1]: row[-1] for row in masked_scores_df.collect()}
    )


def test_segments_are_compact_and_assign_suppliers_to_nearest_centroid(spark, large):
    suppliers = supplier_segments(spark, large).toPandas()
    expected = connect_duckdb(large).sql(
        f"""SELECT num_foucom, avg(date_reception_entrepot::DATE - date_cre_cmd),
                avg((date_reception_entrepot::DATE > date_livraison_entrepot_prevu::DATE)::INT),
                count(cod_blocage) / count(*)
            FROM (SELECT DISTINCT * FROM staging_lines WHERE type_reservation = '{BOUGHT}')
            WHERE num_foucom || date_cre_cmd || date_livraison_entrepot_prevu || date_reception_entrepot IS NOT NULL
            GROUP BY 1 HAVING count(*) >= 5"""
    )
    assert_same_rows(
        suppliers[["num_foucom", *MEASURES]].itertuples(index=False),
        expected.fetchall(),
    )
    scaled_features = suppliers[list(MEASURES)] / suppliers[list(MEASURES)].std(ddof=0)
    centroids = scaled_features.groupby(suppliers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == suppliers.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(scaled_features)), suppliers.segment].sum()
        <= 0.6 * scaled_features.size
    )


@pytest.mark.parametrize(
    "lead_days", [[3], [3, 3], [3, 3, 9], [1, 2, 3, 28], [1, 1, 1, 1, 2, 2, 3, 28]]
)
def test_small_inputs_get_one_segment_per_distinct_feature_vector(
    spark, tmp_path, lead_days
):
    receipts = [
        {
            "num_cmd": order_id,
            "num_foucom": supplier_id,
            "type_reservation": BOUGHT,
            "date_cre_cmd": date(2020, 12, 31),
            "date_livraison_entrepot_prevu": datetime(2021, 2, 1),
            "date_reception_entrepot": datetime(2021, 1, days),
        }
        for supplier_id, days in enumerate(lead_days)
        for order_id in range(5)
    ]
    segments = supplier_segments(
        spark, write_sources(tmp_path, staging_lines=receipts)
    ).collect()
    assert len(segments) == len(lead_days) and {row.segment for row in segments} == set(
        range(len(set(lead_days)))
    )


def test_forecast_outperforms_previous_month_mean(spark, large):
    forecast = warehouse_volume_forecast(spark, large).toPandas()
    volumes = connect_duckdb(large).sql(
        f"""SELECT code_entrepot, day, (
                SELECT count(DISTINCT num_cmd || '/' || date_cre_cmd || '/' || num_ett) FROM staging_lines s
                WHERE s.code_entrepot = w.code_entrepot AND datetime_expedition::DATE = day
            ) AS volume
            FROM (SELECT DISTINCT code_entrepot FROM staging_lines WHERE code_entrepot IS NOT NULL) w
            JOIN ({load_reference_sql("calendar_days")}) ON open AND day BETWEEN '2022-02-01' AND '2022-03-30'"""
    )
    actual = forecast[["code_entrepot", "ship_day", "actual_orders"]]
    assert_same_rows(
        actual.itertuples(index=False), volumes.filter("month(day) = 3").fetchall()
    )
    february_mean = (
        volumes.filter("month(day) = 2").df().groupby("code_entrepot").volume.mean()
    )
    absolute_error = (forecast.forecast_orders - forecast.actual_orders).abs().sum()
    assert (
        absolute_error
        <= 0.9
        * (forecast.code_entrepot.map(february_mean) - forecast.actual_orders)
        .abs()
        .sum()
    )


def test_forecast_trains_on_full_shipment_history(spark, tmp_path):
    shipments = [
        make_line(day, datetime_expedition=datetime(2021, 1, day))
        for day in range(4, 9)
    ]
    forecast = warehouse_volume_forecast(
        spark, write_sources(tmp_path, staging_lines=shipments)
    ).collect()
    assert forecast and all(row.forecast_orders > 0 for row in forecast)


def test_forecast_has_no_leakage_from_forecast_period(spark, sources, tmp_path):
    conn = connect_duckdb(sources)
    training_sources = write_sources(
        tmp_path,
        staging_lines=conn.sql(
            "FROM staging_lines WHERE datetime_expedition < '2022-03-01'"
        ).to_arrow_table(),
        public_holidays=conn.sql("FROM public_holidays").to_arrow_table(),
    )
    forecasts = [
        warehouse_volume_forecast(spark, path).drop("actual_orders")
        for path in (sources, training_sources)
    ]
    assert_same_rows(*forecasts)


@pytest.mark.parametrize(
    ("tables", "dense_hubs"), [("sources", 100), ("awkward_sources", 2)]
)
def test_adjusted_rates_match_dense_ridge_regression(
    spark, request, monkeypatch, tables, dense_hubs
):
    monkeypatch.setattr(adjusted_rates, "MAX_DENSE_HUBS", dense_hubs)
    sources = request.getfixturevalue(tables)
    shipments = (
        connect_duckdb(sources)
        .sql(
            """SELECT code_entrepot AS warehouse, nom_transporteur_agg AS carrier, num_foucom::VARCHAR AS supplier,
               ((retard_non_annule > 0) IS TRUE)::DOUBLE AS late
           FROM (SELECT DISTINCT * FROM staging_lines WHERE datetime_expedition IS NOT NULL)"""
        )
        .df()
        .dropna()
    )
    labels = shipments.pop("late").to_numpy()
    one_hot = pd.get_dummies(shipments, prefix_sep="=", dtype=float)
    design = one_hot.to_numpy()
    effects = np.linalg.solve(
        design.T @ design + 20 * np.eye(design.shape[1]),
        design.T @ (labels - labels.mean()),
    )
    expected = [
        (
            *name.split("=", 1),
            int(column.sum()),
            float(labels @ column / column.sum()),
            float(labels.mean() + effect),
        )
        for name, column, effect in zip(one_hot.columns, design.T, effects)
    ]
    assert_same_rows(adjusted_rates.adjusted_late_rates(spark, sources), expected)
