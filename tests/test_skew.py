"""Test the skew-handling operators against simple reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from tests.checks import assert_same_rows, index_by, session_settings, to_tuples
from tillbook.skew import Fold, lookup, number_rows, running_totals
from tillbook.skew.chains import follow_chains
from tillbook.skew.components import connected_components
from tillbook.skew.slices import SLICE_COLUMN, plan_slices

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key.

    Half of the rows share the same time value, and some have a null time.
    """
    id_col = col("id")
    return spark.range(6000).select(
        "id",
        when(id_col % 3 == 0, 7).when(id_col % 3 == 1, id_col % 500).alias("key"),
        when(id_col % 2 == 0, 5).when(id_col % 11 != 0, id_col * 31 % 97).alias("time"),
        (id_col * 17 % 41 - 20).cast("decimal(19,4)").alias("amount"),
    )


def test_slice_sizes_are_bounded(skewed):
    labelled_df = plan_slices(skewed, ["key"], ["time", "id"]).label(skewed)
    sizes = [
        row[-1] for row in to_tuples(labelled_df.groupBy("key", SLICE_COLUMN).count())
    ]
    assert sum(sizes) == 6000
    assert max(sizes) < 6000 / 8


def test_slicing_scales_to_many_shuffle_partitions(spark):
    df = spark.range(200_000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        numbered_df = number_rows(df, [], ["id"], "n")
    assert numbered_df.filter(col("n") == col("id") + 1).count() == 200_000


def test_uniformly_distributed_keys_are_not_sliced(spark):
    uniform_df = spark.range(6000).withColumn("key", col("id") % 100)
    assert plan_slices(uniform_df, ["key"], ["id"]) is None


@pytest.mark.parametrize("keys", [["key"], ["key", "time"], []])
def test_running_totals_match_native_window(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected_df = skewed.select(
        "*", F.sum("amount").over(window), row_number().over(window)
    )
    totals_df = running_totals(skewed, keys, ["time", "id"], {"total": col("amount")})
    assert_same_rows(
        to_tuples(number_rows(totals_df, keys, ["time", "id"], "n")),
        to_tuples(expected_df),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_native_join(spark, skewed, how):
    lookup_df = spark.range(300).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    result_df = lookup(skewed, lookup_df, "key", how, row_id="id")
    assert_same_rows(
        to_tuples(result_df), to_tuples(skewed.join(lookup_df, "key", how))
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 1, None, 2]), st.integers(-9, 9)), min_size=30
    )
)
def test_sliced_fold_matches_serial_fold(spark, moves):
    def update_non_negative_level(state, row):
        if row.move == 0:
            state.put("level", 4)
            state.put("reset_by", f"row {row.id}")
        elif state.tally("level") + row.move >= 0:
            state.add("level", row.move)
        return int(state.tally("level")), state.read("reset_by")

    rows = [(row_id, key, move) for row_id, (key, move) in enumerate(moves)]
    levels = defaultdict(int)
    resets = {}
    expected = []
    for row_id, key, move in rows:
        if move == 0:
            levels[key], resets[key] = 4, f"row {row_id}"
        elif levels[key] + move >= 0:
            levels[key] += move
        expected.append((row_id, key, move, levels[key], resets.get(key)))

    fold = Fold(
        "key",
        ["id"],
        update_non_negative_level,
        ["id", "move"],
        "level int, reset_by string",
    )
    result_df = fold.over(spark.createDataFrame(rows, "id int, key bigint, move int"))
    assert_same_rows(to_tuples(result_df), expected)


def test_additive_fold_converges_in_two_passes(spark, skewed, fold_passes):
    fold = Fold(
        "key", ["id"], lambda state, _: (int(state.add("n", 1)),), ["id"], "n int"
    )
    assert index_by(fold.over(skewed).filter("key is null"), "n", "id")[2000] == 5999
    assert len(fold_passes) == 2


def test_connected_components_of_long_chain_star_and_pairs(spark):
    nodes = random.Random(0).sample(range(-2000, 2000), 1000)
    chain = nodes[:400]
    star = nodes[400:800]
    pair_nodes = nodes[800:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
        (9999, 9999),
    ]

    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    members = defaultdict(set)
    for node, component in index_by(components_df, "node", "component").items():
        members[component].add(node)
    assert set(map(frozenset, members.values())) == set(
        map(frozenset, [chain, star, *pairs])
    )
    assert all(component in group for component, group in members.items())


def test_follow_chains_resolves_roots_of_chains_and_star(spark):
    parents = (
        {n: n - 1 for n in range(1, 300)}
        | dict.fromkeys(range(300, 600), 7)
        | {900: 901}
    )
    rows = [(node, parent, node % 3) for node, parent in parents.items()]
    expected = {}
    for node, parent, distance in rows:
        root, parent_to_root = expected.get(parent, (parent, 0))
        expected[node] = (root, distance + parent_to_root)
    edges_df = spark.createDataFrame(rows, "node bigint, parent bigint, distance int")
    assert index_by(follow_chains(edges_df), "node", "root", "distance") == expected
    assert follow_chains(edges_df.limit(0)).isEmpty()


def test_follow_chains_raises_on_cycle(spark, monkeypatch):
    monkeypatch.setattr("tillbook.skew.chains._MOST_JUMPS", 3)
    edges_df = spark.createDataFrame(
        [(1, 2, 1), (2, 1, 1)], "node int, parent int, distance int"
    )
    with pytest.raises(ValueError, match="circle"):
        follow_chains(edges_df)
