"""Check physical plan properties that query results on small inputs cannot reveal."""

import re

import pytest
from pyspark.sql import functions as F
from tallymap.operators.joins import broadcast_if_small
from tallymap.operators.proximity import join_within_radius
from tallymap.operators.ranking import top_n_per_group, with_row_number
from tallymap.operators.results import compute_results
from tallymap.queries import audits, geocoding, reports, result_steps, results, spatial
from tallymap.session import shuffle_partitions
from tallymap.sources.csv_files import REGISTRY_LAYOUT, scan_paths
from tests.support import line, table


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.fixture
def crowded_places(spark):
    """Return skewed places: all in one municipality, a third with identical coordinates."""
    return spark.range(0, 30_000, numPartitions=8).select(
        F.col("id").alias("location_id"),
        F.lit("001").alias("cd_municipio"),
        F.when(F.col("id") % 3 > 0, F.col("id") / 1000).otherwise(-1.0).alias("lat"),
        F.lit(1.0).alias("lon"),
    )


def test_filters_and_projections_are_pushed_down(spark, odd_data):
    plan = get_physical_plan(results.office_results(spark, odd_data))
    assert plan.count("FileScan") == 1
    assert "EqualTo(ds_cargo,Vereador)" in plan and "IsNotNull(cd_municipio)" in plan
    assert not re.search("nm_votavel|nr_secao|counted_at", plan)
    assert "EqualTo(cd_municipio,60011)" in get_physical_plan(
        result_steps.municipality_lines(spark, odd_data)
    )


def test_lines_are_hash_aggregated_before_first_shuffle(spark, odd_data):
    below_first_shuffle = get_physical_plan(
        results.office_results(spark, odd_data)
    ).rsplit("Exchange", 1)[1]
    assert "HashAggregate" in below_first_shuffle and "Sort" not in below_first_shuffle


@pytest.mark.parametrize(
    "query",
    [
        result_steps.record_rows,
        result_steps.delivered_counts,
        geocoding.geocode_coverage,
        geocoding.separate_coincident_places,
        geocoding.fuzzy_geocode_matches,
        audits.misplaced_places,
        reports.candidate_strongholds,
        reports.council_seat_allocation,
        spatial.nearest_places,
        audits.coordinate_collisions,
    ],
)
def test_no_cartesian_product_forced_broadcast_single_partition_or_python_udf(
    spark, odd_data, query
):
    assert not re.search(
        "Cartesian|Broadcast|SinglePartition|Python|Pandas|Arrow",
        get_physical_plan(query(spark, odd_data)),
    )


@pytest.mark.parametrize(
    "query", [spatial.smoothed_mayoral_shares, reports.candidate_rivals]
)
def test_block_products_use_one_arrow_udf_and_no_forced_broadcast(
    spark, odd_data, query
):
    plan = get_physical_plan(query(spark, odd_data))
    assert plan.count("InArrow") == 1 and not re.search(
        "Cartesian|Broadcast|SinglePartition|Python|Pandas", plan
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (reports.place_winners, 1),
        (reports.candidate_strongholds, 0),
        (reports.candidate_rivals, 0),
    ],
)
def test_reports_scan_votes_once_or_read_staged_aggregates(
    spark, odd_data, query, scans
):
    assert get_physical_plan(query(spark, odd_data)).count("votes.parquet") == scans


def test_tallies_are_shuffled_once_by_place_and_once_for_label_join(spark, odd_data):
    def count_tally_shuffles(node) -> list[int]:
        if "/tallies-" in node.simpleString(100):
            return [0]
        children = (node.children().apply(i) for i in range(node.children().size()))
        return [
            count + (node.nodeName() == "Exchange")
            for child in children
            for count in count_tally_shuffles(child)
        ]

    plan = (
        results.compute_all(spark, odd_data)
        .rows._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    assert count_tally_shuffles(plan) == [2]


def test_label_join_spreads_hot_ballot_option_across_partitions(spark):
    lines = table(spark, "votes", [line("10", 1, str(i)) for i in range(4000)])
    df = compute_results(
        lines,
        table(spark, "candidates"),
        table(spark, "municipalities"),
        hot_option_rows=999,
    ).rows
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2000


def test_raw_lines_are_parsed_without_a_shuffle(spark, tmp_path):
    (tmp_path / "registry.csv").write_text(";".join(REGISTRY_LAYOUT.columns).upper())
    plan = get_physical_plan(
        scan_paths(spark, str(tmp_path), REGISTRY_LAYOUT).accepted()
    )
    assert "Exchange" not in plan[: plan.index("MapInArrow")]


def test_broadcasts_only_below_size_threshold(spark):
    for max_bytes, expect_broadcast in ((10_000, True), (100, False)):
        joined = spark.range(5000).join(
            broadcast_if_small(spark.range(100), max_bytes), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined)) is expect_broadcast


def test_radius_join_partitions_are_not_coalesced(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    points = spark.range(400).select(
        F.lit(0).alias("town"), F.col("id").cast("double").alias("x")
    )
    pairs = join_within_radius(points, points, ["town"], 1.5, ["x"])
    assert pairs.rdd.getNumPartitions() == shuffle_partitions(spark)


def test_top_n_limits_hot_group_before_shuffle(crowded_places):
    plan = get_physical_plan(
        top_n_per_group(crowded_places, ["lat"], ["location_id"], 5)
    )
    assert "WindowGroupLimit" in plan.rsplit("Exchange", 1)[1]


def test_row_number_on_hot_group_applies_window_only_to_range_counts(crowded_places):
    plan = get_physical_plan(
        with_row_number(crowded_places, ["cd_municipio"], ["lat", "location_id"])
    )
    assert plan.count("Window ") == 1 and "HashAggregate" in plan.split("Window ")[1]
