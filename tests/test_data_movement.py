"""Test how much data jobs shuffle, broadcast and store, using Spark SQL metrics. All names are synthetic."""

from collections.abc import Iterator
from hashlib import shake_128

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tallymap.operators.joins import HOT_KEY_ROWS
from tallymap.plans.districts import compute_district_results
from tallymap.queries import ingestion, models, result_steps, results
from tallymap.schemas import PLACE_TEXT_COLUMNS
from tallymap.sources.tables import read_table
from tests.support import line, municipality, collect_rows, write_tables
from tests.test_final_count import DELIVERY_CSV, change

PLACES, OPTIONS, NAME_BYTES = 300, 48, 384
LINE_COUNT = PLACES * OPTIONS


def executed_nodes(df) -> Iterator:
    stack = [df.select("*")._jdf.queryExecution().executedPlan()]
    stack[0].execute().count()
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            yield node
            stack += [node.children().apply(i) for i in range(node.children().size())]


def total(df, operator: str, metric: str) -> int:
    return sum(
        node.metrics().apply(metric).value()
        for node in executed_nodes(df)
        if node.nodeName() == operator
    )


@pytest.fixture(scope="module")
def towns(tmp_path_factory) -> str:
    """Write ten municipalities with long, incompressible place names, plus a delivery, a duplicate and a correction."""
    names = [shake_128(bytes(i)).hexdigest(NAME_BYTES // 2) for i in range(PLACES)]
    votes = [
        line(
            str(10 + option),
            1 + option % 5,
            name,
            cd_municipio=f"{i % 10:03d}",
            nr_secao=str(i // 10),
        )
        for i, name in enumerate(names)
        for option in range(OPTIONS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("towns"),
        votes=[*votes, votes[0]],
        vote_files=[{"content": DELIVERY_CSV.encode()}],
        vote_corrections=[change("22", 6)],
        municipalities=[municipality()],
    )


@pytest.fixture
def shuffled(spark, towns, configure, monkeypatch):
    """Return a function that sums a shuffle metric over every DataFrame a query writes, checkpoints or returns."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
        }
    )

    def measure(query, metric: str) -> int:
        totals = []
        original_write = DataFrameWriter.parquet
        original_checkpoint = DataFrame.checkpoint

        def record_metric(df):
            totals.append(total(df, "Exchange", metric))
            return df

        def instrumented_write(writer, *args, **options):
            record_metric(writer._df)
            original_write(writer, *args, **options)

        monkeypatch.setattr(DataFrameWriter, "parquet", instrumented_write)
        monkeypatch.setattr(
            DataFrame, "checkpoint", lambda df: original_checkpoint(record_metric(df))
        )
        record_metric(query(spark, towns))
        return sum(totals)

    return measure


@pytest.mark.parametrize(
    "query",
    [
        ingestion.final_count_job,
        models.flag_anomalous_sections,
        ingestion.refresh_corrected_results,
        results.candidate_place_results,
        results.results_map_job,
        result_steps.record_texts,
        results.national_results_job,
        results.export_candidate_records,
        result_steps.written_records,
        result_steps.record_rows,
        result_steps.sorted_summary,
        results.candidate_summary,
        result_steps.written_summaries,
    ],
)
def test_total_shuffle_bytes_are_below_one_place_name_per_line(shuffled, query):
    assert shuffled(query, "shuffleBytesWritten") < LINE_COUNT * NAME_BYTES


def test_shuffle_bytes_per_site_release_are_below_one_place_name_per_line(shuffled):
    assert (
        shuffled(results.deploy_site_job, "shuffleBytesWritten")
        < 2 * LINE_COUNT * NAME_BYTES
    )


def test_corrections_do_not_shuffle_unaffected_lines(shuffled):
    assert (
        shuffled(ingestion.apply_vote_corrections, "shuffleRecordsWritten")
        < LINE_COUNT / 10
    )


def test_deliveries_do_not_shuffle_unaffected_sections(shuffled):
    assert (
        shuffled(ingestion.load_vote_deliveries, "shuffleRecordsWritten")
        < LINE_COUNT / 10
    )


def single_district_results(lines_df):
    """Compute district results for ``lines_df`` with every polling place assigned to district 1."""
    places = lines_df.select("cd_municipio", *PLACE_TEXT_COLUMNS).distinct().collect()
    schema = "location_id bigint, cd_municipio string, name string, address string, district int"
    assignments_df = lines_df.sparkSession.createDataFrame(
        [(i, *row, 1) for i, row in enumerate(places)], schema
    )
    return compute_district_results(lines_df, assignments_df)


def test_district_results_shuffle_lines_once(shuffled):
    def query(spark, data_dir):
        return single_district_results(read_table(spark, data_dir, "votes"))

    assert shuffled(query, "shuffleRecordsWritten") < 1.5 * LINE_COUNT


def test_skewed_place_is_pre_aggregated_before_district_join(spark, towns, shuffled):
    lines_df = read_table(spark, towns, "votes")
    hot_key_df = lines_df.where("line_no = 1").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(HOT_KEY_ROWS)))
    )
    skewed_df = lines_df.unionByName(hot_key_df.drop("copy"))
    totals_df = skewed_df.groupBy("cd_municipio", "nr_votavel").sum("qt_votos")
    assert collect_rows(
        single_district_results(skewed_df), "cd_municipio", "nr_votavel", "votes"
    ) == collect_rows(totals_df)
    assert (
        shuffled(lambda *_: single_district_results(skewed_df), "shuffleRecordsWritten")
        < 1.5 * LINE_COUNT
    )
