import random
import statistics
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymap.operators.components import with_connected_component
from tallymap.operators.identities import resolve_sites
from tallymap.operators.joins import find_hot_keys
from tallymap.operators.ranking import (
    exact_median,
    top_n_per_group,
    with_row_number,
    with_skew_aware_row_number,
)
from tests.support import assert_rows, line, collect_rows, table


@pytest.fixture(autouse=True)
def many_partitions(configure):
    """Disable partition coalescing so small inputs span multiple tasks, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def skewed(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randrange(40), n)
        for n in range(901)
    ]
    return spark.createDataFrame(
        [*rows, ("lone", 1, -1)], "group string, value int, id int"
    )


@pytest.mark.parametrize("group", [["group"], []])
def test_row_numbers_match_window_function(skewed, group):
    order = [F.desc("value"), "id"]
    window = Window.partitionBy(*group)
    expected = skewed.select(
        "id", F.row_number().over(window.orderBy(*order)), F.count("*").over(window)
    )
    numbered = with_row_number(skewed, group, order, group_size="size")
    assert collect_rows(numbered, "id", "position", "size") == collect_rows(expected)


@pytest.mark.parametrize(("min_rows", "n_hot"), [(1000, 0), (300, 1), (2, 4)])
def test_row_numbers_do_not_depend_on_hot_keys(skewed, min_rows, n_hot):
    hot_keys = find_hot_keys(
        skewed.groupBy("group").count(), ["group"], "count", min_rows
    )
    numbered = with_skew_aware_row_number(
        skewed, ["group"], ["value", "id"], "position", hot_keys
    )
    expected = with_row_number(skewed, ["group"], ["value", "id"])
    assert len(hot_keys) == n_hot and numbered.dtypes == expected.dtypes
    assert_rows(collect_rows(numbered), collect_rows(expected))


def test_top_n_is_unchanged_when_limit_exceeds_pushdown_threshold(skewed, configure):
    pushed_down = collect_rows(top_n_per_group(skewed, ["group"], ["value", "id"], 20))
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    assert (
        collect_rows(top_n_per_group(skewed, ["group"], ["value", "id"], 20))
        == pushed_down
    )
    assert len(pushed_down) == 4 * 20 + 1


def test_exact_median(skewed):
    ids_by_group = collect_rows(skewed.groupBy("group").agg(F.collect_list("id")))
    assert_rows(
        collect_rows(exact_median(skewed, ["group"], "id")),
        [
            (group, len(ids), float(statistics.median(ids)))
            for group, ids in ids_by_group
        ],
    )


def test_connected_components_of_chains_cycles_stars_and_isolated_nodes(spark):
    ids = random.Random(2).sample(range(-(10**15), 10**15), 1000)
    chain = ids[:500]
    cycle = ids[500:600]
    star = ids[600:990]
    isolated = ids[990:]
    edges = [
        *pairwise(chain),
        *pairwise([*cycle, cycle[0]]),
        *((star[0], node) for node in star),
    ]
    result = with_connected_component(
        spark.createDataFrame([(node,) for node in ids], "id bigint"),
        "id",
        spark.createDataFrame(edges + edges[::9], "node bigint, parent bigint"),
    )
    components = [chain, cycle, star, *([node] for node in isolated)]
    assert_rows(
        collect_rows(result),
        [(node, min(component)) for component in components for node in component],
    )


def test_sites_are_linked_transitively_by_name_and_address(spark):
    chain = [
        (f"e. {n // 2}" if n % 2 else f"E-{n // 2}", f"RUA {(n + 1) // 2}")
        for n in range(60)
    ]
    unlinked = [("?", "AV. 1"), ("!", "AV. 2"), ("É 1", "AV. 3")]
    lines = [
        line("10", 1, name, ds_local_votacao_endereco=address)
        for name, address in chain + unlinked
    ]
    sites = resolve_sites(
        table(spark, "votes", [*lines, lines[3] | {"cd_municipio": "002"}])
    )
    assert_rows(
        collect_rows(sites.groupBy("cd_municipio", "site_name", "spellings").count()),
        [
            ("001", "E-0", 60, 60),
            *(("001", name, 1, 1) for name, _ in unlinked),
            ("002", "e. 1", 1, 1),
        ],
    )
