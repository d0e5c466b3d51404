from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from pledgeline.operators import groups as groups_module
from pledgeline.operators.components import connected_components
from pledgeline.operators.distinct import select_distinct_rows
from pledgeline.operators.groups import (
    HotGroups,
    transform_by_group_size,
    join_salted,
    join_lookup,
    join_on,
    with_group_aggregates,
)
from pledgeline.operators.intervals import daily_open_totals
from pledgeline.operators.ranking import (
    histogram_quantile,
    rank_by_count,
    with_cumulative_weight,
)
from pledgeline.operators.rule_list import Rule, RuleList
from pledgeline.operators.sequences import min_over_later_times, summarize_value_changes
from tests.support import assert_same_rows, explain_plan, session_settings


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows: a third with key 0, a sixth with a null key, and the rest in small groups."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN 1 + id div 10 END AS key"
    )
    return spark.range(0, 3000, 1, 4).selectExpr("id", key_expr)


@pytest.mark.usefixtures("as_if_huge")
class TestHotGroups:
    def test_group_aggregates_match_window_aggregates(self, skewed):
        expected_df = skewed.selectExpr(
            "*", "sum(id) OVER (PARTITION BY key)", "count(*) OVER (PARTITION BY key)"
        )
        assert_same_rows(
            with_group_aggregates(skewed, ["key"], total="sum(id)", size="count(*)"),
            expected_df,
        )

    @pytest.mark.parametrize("nulls_match", [False, True])
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, spark, skewed, how, nulls_match):
        right_df = spark.createDataFrame(
            [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (-1, "e")],
            "key bigint, tag string",
        )
        join_args = (skewed, right_df, ["key"], how, nulls_match)
        assert_same_rows(join_salted(*join_args), join_on(*join_args))

    @pytest.mark.parametrize(("most_rows", "broadcast"), [(3, True), (2, False)])
    def test_lookup_is_broadcast_only_within_row_limit(
        self, spark, skewed, monkeypatch, most_rows, broadcast
    ):
        monkeypatch.setattr(groups_module, "MAX_LOOKUP_ROWS", most_rows)
        join_args = (
            skewed,
            spark.range(3).selectExpr("id AS key", "-id AS tag"),
            ["key"],
            "left",
        )
        joined_df = join_lookup(*join_args)
        assert ("SortMergeJoin" not in explain_plan(joined_df)) == broadcast
        assert_same_rows(joined_df, join_on(*join_args))

    def test_hot_key_is_spread_across_partitions(self, spark, skewed):
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            totals_df = with_group_aggregates(skewed, ["key"], size="count(*)")
            rows = totals_df.select(
                "key", "size", F.spark_partition_id().alias("task")
            ).collect()
        assert (
            max(Counter(row.task for row in rows if row.key == 0).values()) < 1000 / 3
        )

    @pytest.mark.parametrize(("parts", "salted"), [(3, True), (101, False)])
    def test_subgroups_are_salted_only_when_still_skewed(self, skewed, parts, salted):
        input_df = skewed.withColumn("part", F.col("id") % parts)
        subgroup_keys = ["key", "part"]
        totals_df = transform_by_group_size(
            input_df,
            ["key"],
            lambda df, groups: groups.with_totals(df, subgroup_keys, total="sum(id)"),
        )
        assert ("_slice" in explain_plan(totals_df)) == salted
        assert_same_rows(
            totals_df, input_df.selectExpr("*", "sum(id) OVER (PARTITION BY key, part)")
        )

    @pytest.mark.parametrize(
        ("most_broadcast", "hot"), [(2, "key = 0 OR key IS NULL"), (1, "true")]
    )
    def test_all_hot_keys_are_salted_when_key_list_limit_is_exceeded(
        self, skewed, monkeypatch, most_broadcast, hot
    ):
        monkeypatch.setattr(groups_module, "MAX_LISTED_KEYS", 1)
        monkeypatch.setattr(groups_module, "MAX_LOOKUP_ROWS", most_broadcast)
        flagged_df = transform_by_group_size(
            skewed,
            ["key"],
            lambda df, groups: df.withColumn(
                "hot", F.lit(isinstance(groups, HotGroups))
            ),
        )
        assert_same_rows(flagged_df, skewed.withColumn("hot", F.expr(hot)))

    def test_hot_keys_are_salted_even_below_broadcast_threshold(self, spark, skewed):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
            assert "_slice" in explain_plan(
                with_group_aggregates(skewed, ["key"], size="count(*)")
            )


def test_deduplication_considers_unselected_columns(spark):
    values = [
        (1, None, "", ""),
        (None, 1, "", ""),
        (0, 0, "ab", "c"),
        (0, 0, "a", "bc"),
        (0, 0, "", None),
    ]
    values += [(0, 0, None, ""), (0, None, None, None), (None, None, None, None)]
    df = spark.createDataFrame(values * 3, "a int, b int, c string, d string")
    assert select_distinct_rows(df, df.columns, F.lit(1)).count() == len(values)


class TestRuleList:
    RULES = RuleList(
        (
            Rule(5, "it's big", "n > 10"),
            Rule(2, "seen", "n > 0", evidence="seen"),
            Rule(9, "other"),
        )
    )

    def test_one_step_and_two_step_evaluation_return_first_matching_rule(self, spark):
        df = spark.createDataFrame(
            [(11, True), (1, True), (1, None), (None, True)], "n int, seen boolean"
        )
        df = df.withColumn("own", self.RULES.own_matches()).withColumn(
            "won", self.RULES.winner("own")
        )
        result_df = df.select(
            "won",
            self.RULES.first_match(),
            self.RULES.true_rules("own"),
            self.RULES.label_of("won"),
        )
        assert result_df.collect() == [
            (5, 5, [5, 2, 9], "it's big"),
            (2, 2, [2, 9], "seen"),
            (9, 9, [9], "other"),
            (9, 9, [9], "other"),
        ]

    def test_edits_do_not_mutate_original(self):
        edited_rules = self.RULES.insert_after(5, Rule(1, "new")).require([2], "n < 5")
        assert (
            edited_rules.numbers == [5, 1, 2, 9]
            and edited_rules.rules[2].condition == "(n > 0) AND (n < 5)"
        )
        assert self.RULES.numbers == [5, 2, 9] and self.RULES.self_evident(
            [2, 9]
        ).numbers == [9]

    def test_rejects_unknown_and_duplicate_rule_numbers(self):
        with pytest.raises(ValueError, match="no rule 3"):
            self.RULES.require([3], "true")
        with pytest.raises(ValueError, match="its own number"):
            self.RULES.insert_after(5, Rule(9, "again"))


def test_ties_get_same_rank_and_cumulative_share(spark):
    df = spark.createDataFrame([(4,), (3,), (3,), (0,)], "n bigint")
    assert_same_rows(
        rank_by_count(df, "n", "place", "share"),
        [(4, 1, 0.4), (3, 2, 1.0), (3, 2, 1.0), (0, 4, 1.0)],
    )
    assert_same_rows(
        rank_by_count(df.filter("n = 0"), "n", "place", "share"), [(0, 1, None)]
    )


def test_histogram_quantiles_are_exact_at_the_boundary(spark):
    counts = [("a", 1, 5), ("a", 2, 4), ("a", 7, 1), ("a", None, 50), ("b", None, 3)]
    histogram_df = with_cumulative_weight(
        spark.createDataFrame(counts, "g string, v int, n bigint"), ["g"], "v", "n"
    )
    quantiles_df = histogram_df.groupBy("g").agg(
        *(histogram_quantile("v", percent) for percent in (50, 51, 90, 91))
    )
    assert_same_rows(quantiles_df, [("a", 1, 2, 2, 7), ("b", None, None, None, None)])


@pytest.fixture
def timeline():
    """Return (group, timestamp, value) rows spanning a few hours, with many tied timestamps and one hot key."""
    rng = Random(3)
    start = datetime(2021, 3, 28)
    return [
        (
            rng.choice([0, rng.randrange(40)]),
            start + timedelta(minutes=20 * rng.randrange(15)),
            rng.randrange(4),
        )
        for _ in range(300)
    ]


def test_min_over_later_times_matches_pairwise_comparison(spark, timeline):
    df = spark.createDataFrame(timeline, "g int, t timestamp_ntz, v int")
    expected = {
        (
            group,
            time,
            min((v for g, t, v in timeline if g == group and t > time), default=None),
        )
        for group, time, _ in timeline
    }
    assert_same_rows(min_over_later_times(df, ["g"], "t", "v", "later"), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_value_changes_match_sequential_scan(spark, timeline):
    expected = []
    for group in {group for group, _, _ in timeline}:
        times, values = zip(*sorted({(t, v) for g, t, v in timeline if g == group}))
        if change_count := sum(
            previous != current for previous, current in zip(values, values[1:])
        ):
            expected.append(
                (
                    group,
                    change_count,
                    values[0],
                    times[0],
                    values[-1],
                    times[-1],
                    len(set(values)),
                )
            )
    df = spark.createDataFrame(timeline, "g int, t timestamp_ntz, v int")
    assert_same_rows(summarize_value_changes(df, ["g"], "t", "v"), expected)


def test_daily_open_totals_match_expanded_intervals(spark):
    rng = Random(5)
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(30)]
    intervals = [
        (rng.choice(["a", None]), rng.choice(days), rng.choice([*days, None]), n)
        for n in range(40)
    ]
    expected = []
    for group in ("a", None):
        for day in days[:25]:
            if amounts := [
                n
                for g, start, end, n in intervals
                if g == group and start <= day and (end is None or day < end)
            ]:
                expected.append((group, day, len(amounts), sum(amounts)))
    df = spark.createDataFrame(
        [*intervals, ("a", None, None, 1)], "g string, a date, b date, n int"
    )
    assert_same_rows(
        daily_open_totals(df, ["g"], "a", "b", days[24], total="n"), expected
    )


def test_connected_components_on_shuffled_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(-100, 100), 200)
    star = [(1000, leaf) for leaf in range(500, 560)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *star,
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (3000, 3000),
    ]
    expected = [(node, -100) for node in range(-99, 100)] + [
        (node, 500) for node in (*range(501, 560), 1000)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert_same_rows(components_df, [*expected, (2001, 2000), (2002, 2000)])
