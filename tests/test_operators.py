"""Compare operators with native window functions, native joins and brute-force results on skewed data."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    median,
    spark_partition_id,
    struct,
)

from lakewright.errors import MissingInputError
from lakewright.operators import checks, graphs, ordered
from lakewright.operators.edit_distance import (
    MAX_LENGTH_FOR_DELETIONS,
    find_similar_pairs,
)
from lakewright.operators.joins import get_broadcast_threshold, lookup_join, salted_join
from lakewright.operators.kmeans import k_means
from lakewright.operators.prefilter import bloom_prefilter
from lakewright.operators.regression import FeatureSpec, fit_linear
from lakewright.sources.tables import create_local_df
from lakewright.workspace import store
from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows where about half share one hot key and about a sixth have a null key."""
    rng = Random(3)
    keys = rng.choices([1, None, *range(2, 202)], [300, 100, *[1] * 200], k=3000)
    rows = [
        (key, i**3 - 10**9, rng.choice([None, *range(9)])) for i, key in enumerate(keys)
    ]
    return create_local_df(
        spark, rng.sample(rows, len(rows)), "key int, place bigint, value int"
    )


@pytest.mark.parametrize("slice_rows", [1, 40, 100_000])
def test_window_measures_match_native_window_functions(skewed, slice_rows):
    value = col("value")
    amount = coalesce("value", lit(0))
    actual_df = ordered.with_window_measures(
        ordered.assign_slices(skewed, ["key"], col("place"), slice_rows=slice_rows),
        ["key"],
        before=ordered.lag_value(value),
        after=ordered.lead_value(value),
        so_far=ordered.running_sum(amount),
        total=ordered.group_sum(amount),
        highest=ordered.preceding_max(value),
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = skewed.select(
        "*",
        lag(value).over(window),
        lead(value).over(window),
        F.sum(amount).over(window),
        F.sum(amount).over(Window.partitionBy("key")),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_same_rows(
        actual_df.select(
            *skewed.columns, "before", "after", "so_far", "total", "highest"
        ),
        expected_df,
    )


def test_assign_slices_splits_hot_key_into_small_slices(skewed):
    slice_sizes_df = (
        ordered.assign_slices(skewed, ["key"], col("place"), slice_rows=20)
        .groupBy("key", "_slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 200


def test_rank_is_dense_and_puts_nulls_last(skewed):
    ranked_df = ordered.with_rank(
        skewed, "rank", struct(ordered.nulls_last("value"), "place")
    )
    sorted_rows = sorted(
        skewed.collect(), key=lambda row: (row.value is None, row.value, row.place)
    )
    assert_same_rows(
        ranked_df, [(rank, *row) for rank, row in enumerate(sorted_rows, 1)]
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, skewed, setting, how, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    lookup_df = spark.range(1, 300, 2).selectExpr("id AS key", "id * 10 AS found")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    ("threshold", "size"),
    [("-1", -1), ("10485760b", 10 << 20), ("64MB", 64 << 20), ("1g", 1 << 30)],
)
def test_broadcast_threshold_is_parsed_to_bytes(spark, setting, threshold, size):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert get_broadcast_threshold(spark) == size


def test_salted_join_matches_native_join_and_distributes_hot_key(
    spark, skewed, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    right_df = spark.range(300).selectExpr("int(id % 100) AS key", "id AS found")
    joined_df = salted_join(skewed, store(right_df), "key", rows_per_task=50)
    assert_same_rows(joined_df, skewed.join(right_df, "key"))
    assert (
        len(
            {
                row[-1]
                for row in joined_df.select("key", spark_partition_id()).collect()
                if row.key == 1
            }
        )
        > 4
    )


def test_large_lookup_supports_struct_join_key(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(50).selectExpr("struct(id) AS key")
    assert lookup_join(df, df.filter("key.id < 7"), ["key"]).count() == 7


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id % 7, 0) AS kind", "id")
    filtered_df = bloom_prefilter(df, store(df.filter("id % 100 = 0")), ["kind", "id"])
    assert (
        filtered_df.filter("id % 100 = 0").count() == 2000
        and filtered_df.count() < 2200
    )
    assert bloom_prefilter(df, store(df.filter("false")), ["id"]).isEmpty()


def test_checks_report_failure_counts_and_failing_rows(spark):
    df = create_local_df(
        spark, [(1, 5), (1, 0), (None, None), (None, 2), (2, 1)], "key int, amount int"
    )
    positive_check = checks.ConditionCheck("positive", "amount > 0")
    unique_check = checks.UniqueCheck("unique", ("key",))
    nullable_unique_check = checks.UniqueCheck(
        "unique_if_set", ("key",), skip_nulls=True
    )
    all_checks = [
        positive_check,
        checks.not_null("keyed", "key"),
        unique_check,
        nullable_unique_check,
    ]
    assert collect_sorted_rows(checks.check_report(df, all_checks)) == [
        ("keyed", 5, 2, 0, False),
        ("positive", 5, 1, 1, False),
        ("unique", 5, 2, 0, False),
        ("unique_if_set", 5, 1, 0, False),
    ]
    assert collect_sorted_rows(positive_check.failing(df)) == [(1, 0)]
    assert collect_sorted_rows(unique_check.failing(df)) == [(1, 2), (None, 2)]
    assert [
        row.passed
        for row in checks.check_report(df.filter("false"), all_checks).collect()
    ] == [True] * 4


def test_page_rank_handles_dangling_nodes_and_self_loops(spark):
    edges = [
        (1, 2, 5),
        (2, 1, 1),
        (2, 3, 9),
        (3, 3, 1),
        (3, 4, 2),
        (5, 1, 1),
        (1, 3, 2),
    ]
    expected = brute_force.page_rank(edges)
    scores_df = graphs.page_rank(
        create_local_df(spark, edges, "source int, target int, weight bigint")
    )
    assert {row.node: row.score for row in scores_df.collect()} == pytest.approx(
        expected, rel=1e-4
    )


def test_shortest_paths_prefer_fewer_hops(spark):
    rng = Random(4)
    costs = {
        (rng.randrange(25), rng.randrange(25)): rng.randint(1, 3) for _ in range(70)
    }
    edges = [(*pair, cost) for pair, cost in costs.items()]
    paths_df = graphs.shortest_paths(
        create_local_df(spark, edges, "source int, target int, cost bigint")
    )
    assert_same_rows(paths_df, brute_force.shortest_paths(edges))


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_connected_components_on_path_and_star_graphs(spark, setting, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = Random(5)
    shuffled_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(node, node + 1) for node in range(1000, 1300)],
        (7000, 7000),
    ]
    edges += [(2500, node) for node in range(2000, 2400)] * 2
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    components_df = graphs.connected_components(
        create_local_df(spark, edges, "source int, target int")
    )
    assert_same_rows(
        components_df,
        [
            pair
            for pair in brute_force.connected_components(edges).items()
            if pair[0] != pair[1]
        ],
    )


def test_resolve_chains_handles_merging_chains(spark):
    links = [(node, node + 1, -node) for node in range(100)] + [
        (100, None, 7),
        (200, 50, 0),
        (300, None, 8),
    ]
    resolved_df = graphs.resolve_chains(
        create_local_df(spark, links, "node int, successor int, value int")
    )
    assert_same_rows(
        resolved_df,
        [(node, 7, 101 - node) for node in range(101)] + [(200, 7, 52), (300, 8, 1)],
    )


@pytest.mark.parametrize("crowd", [0, 10_000])
def test_similar_pairs_match_brute_force(spark, crowd):
    rng = Random(6)

    def add_typos(word: str) -> str:
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(word) + 1)
            word = (
                word[:position]
                + rng.choice(["", "a", "😀"])
                + word[position + rng.randrange(2) :]
            )
        return word

    lengths = [
        0,
        2,
        4,
        7,
        15,
        MAX_LENGTH_FOR_DELETIONS - 2,
        MAX_LENGTH_FOR_DELETIONS,
        70,
    ]
    words = ["".join(rng.choices("abc😀", k=length)) for length in lengths]
    rows = [(i, i % 2, add_typos(rng.choice(words))) for i in range(500)]
    expected = [
        (left[0], right[0], left[1], distance)
        for left, right in combinations(rows, 2)
        if left[1] == right[1]
        and (distance := brute_force.edit_distance(left[2], right[2])) <= 2
    ]
    assert_same_rows(
        find_similar_pairs(
            create_local_df(spark, rows, "id int, block int, text string"), crowd
        ),
        expected,
    )


def test_long_names_with_common_prefix_avoid_all_pairs_comparison(spark):
    name_expr = "'maria del carmen x' || left(sha1(string(id)), 35) AS text"
    names_df = spark.range(20_000).selectExpr("id", "0 AS block", name_expr)
    typos_df = names_df.filter("id % 500 = 0").selectExpr(
        "id + 20000", "block", "overlay(text, '??', 20 + int(id / 700))"
    )
    assert_same_rows(
        find_similar_pairs(names_df.union(typos_df)),
        [(left_id, left_id + 20_000, 0, 2) for left_id in range(0, 20_000, 500)],
    )


def test_k_means_fills_empty_clusters(spark):
    points_df = create_local_df(
        spark, [([float(x), 0.0],) for x in (0, 0, 1, 10, 20)], "point array<double>"
    )
    assert (
        len(
            {row.cluster for row in k_means(points_df, "point", 2, 4, lit(0)).collect()}
        )
        == 4
    )
    assert {
        row.distance for row in k_means(points_df, "point", 2, 9, lit(0)).collect()
    } == {0.0}
    assert k_means(points_df.filter("false"), "point", 2, 4, lit(0)).isEmpty()


def test_robust_fit_ignores_outlier_labels(spark):
    df = spark.range(2000).selectExpr(
        "id % 50 AS x",
        "nullif(id % 3, 0) AS kind",
        "3 * x + 5 * (id % 3) + if(id % 97 = 0, 1000, 0) AS y",
    )
    features = FeatureSpec(["x"], ["kind"])
    model = fit_linear(df, features, col("y"), refits=3)
    assert df.agg(median(F.abs(model.predict() - col("y")))).first()[0] < 0.1
    with pytest.raises(MissingInputError):
        fit_linear(df.filter("false"), features, col("y"))
