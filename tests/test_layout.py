from functools import partial

from pyspark.sql import functions as F

from tallymap.models.anomalies import rank_sections_by_anomaly
from tallymap.operators.layout import Layout
from tallymap.queries import result_steps
from tallymap.schemas import SECTION_KEY
from tallymap.sources.tables import read_tables
from tests.support import assert_rows, line, collect_rows, table, write_tables
from tests.test_data_movement import total


def test_hot_key_rows_are_pre_aggregated_before_shuffle(spark):
    votes_df = table(
        spark, "votes", [line("10", 1)] * 3000 + [line("10", 2, nr_secao="2")]
    )
    counts_df = votes_df.select(*SECTION_KEY, "qt_votos")
    totals_df = Layout.of(votes_df, hot_rows=100).aggregate(
        counts_df, SECTION_KEY, [], F.sum("qt_votos").alias("qt_votos")
    )
    assert collect_rows(totals_df, "nr_secao", "qt_votos") == [("1", 3000), ("2", 2)]
    assert total(totals_df, "Exchange", "shuffleRecordsWritten") < 300


def test_anomaly_scores_are_unchanged_when_peer_groups_span_partitions(
    spark, odd_data, monkeypatch
):
    inputs = read_tables(spark, odd_data, "votes", "section_rolls")
    columns = [*SECTION_KEY, "turnout_z", "pattern_z"]
    expected = collect_rows(rank_sections_by_anomaly(*inputs), *columns)
    monkeypatch.setattr(Layout, "of", partial(Layout.of, hot_rows=1))
    assert_rows(collect_rows(rank_sections_by_anomaly(*inputs), *columns), expected)


def test_tally_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallymap.operators.layout.TASK_ROWS", 100)
    input_dir = write_tables(
        tmp_path, votes=[line("10", 1, cd_municipio=str(i)) for i in range(3000)]
    )
    partition_sizes = [
        size
        for _, size in result_steps.tallies(spark, input_dir)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 200
