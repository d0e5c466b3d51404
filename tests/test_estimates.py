"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from pledgeline.reports.estimates import (
    SKETCH_MONTH,
    approx_delivery_quantiles,
    approx_heavy_late_articles,
    approx_late_order_counts,
)
from pledgeline.sources.dated_table import DatedTable
from tests.support import connect_duckdb


@pytest.fixture(params=["awkward", "large"])
def folder(request, awkward_sources, sample_data):
    return awkward_sources if request.param == "awkward" else str(sample_data / "sf0.1")


def test_distinct_counts_are_within_five_percent(spark, folder, tmp_path):
    exact = connect_duckdb(folder).sql(
        """SELECT coalesce(period, 'all'), count(DISTINCT date_liv_initiale),
               count(DISTINCT num_cmd || '/' || date_cre_cmd || '/' || num_ett), count(DISTINCT id_unique_contenant)
           FROM (SELECT *, strftime(date_liv_initiale, '%Y-%m') AS period FROM staging_lines)
           WHERE retard_non_annule > 0 AND period IS NOT NULL
           GROUP BY ROLLUP (period)"""
    )
    exact_counts = {period: counts for period, *counts in exact.fetchall()}
    estimates = approx_late_order_counts(spark, folder, str(tmp_path)).collect()
    assert sorted(row.promise_period for row in estimates) == sorted(exact_counts)
    for period, *counts in estimates:
        assert counts == pytest.approx(exact_counts[period][1:], rel=0.05, abs=2)
    assert (
        DatedTable(spark, str(tmp_path), SKETCH_MONTH).read().count()
        == exact_counts["all"][0]
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT code_entrepot, type_reservation,
               list_sort(list(date_diff('microsecond', date_valid_cmd, datetime_livraison) // 60000000))
           FROM staging_lines WHERE datetime_livraison >= date_valid_cmd GROUP BY 1, 2"""
    )
    groups = {
        (warehouse, reservation_type): minutes
        for warehouse, reservation_type, minutes in exact.fetchall()
    }
    estimates = approx_delivery_quantiles(spark, folder).collect()
    assert len(estimates) == len(groups)
    for warehouse, reservation_type, n_rows, *quantiles in estimates:
        minutes = groups[warehouse, reservation_type]
        assert n_rows == len(minutes) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(minutes, value) + 1
            max_rank = bisect_right(minutes, value)
            tolerance = 0.005 * n_rows + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n_rows <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_articles_and_exclude_rare_ones(
    spark, folder
):
    exact_sql = "SELECT num_art, count(*) FROM staging_lines WHERE retard_non_annule > 0 AND num_art IS NOT NULL GROUP BY 1"
    counts = dict(connect_duckdb(folder).sql(exact_sql).fetchall())
    total = sum(counts.values())
    estimates_df = approx_heavy_late_articles(spark, folder)
    assert estimates_df.dtypes == [
        ("num_art", "bigint"),
        ("late_rows", "bigint"),
        ("total_late_rows", "bigint"),
    ]
    estimates = estimates_df.collect()
    assert estimates and {
        article for article, n in counts.items() if n >= 0.005 * total
    } <= {row.num_art for row in estimates}
    for article, late_rows, total_late_rows in estimates:
        assert counts[article] >= 0.004 * total and total_late_rows == total
        assert abs(late_rows - counts[article]) <= 0.001 * total
