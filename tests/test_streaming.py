"""Test that each streaming table matches its batch SQL query despite out-of-order input, crashes and compaction."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallymap import cli
from tallymap.queries import streams_sql
from tallymap.schemas import TABLE_SCHEMAS, to_ddl
from tallymap.sources.tables import read_tables, table_path
from tallymap.streaming import count
from tallymap.streaming.job import read_parquet_stream
from tests.support import arrow_table, assert_matches_sql, at, line, collect_rows

REFERENCE_SQL = {
    "file-totals": streams_sql.STREAM_VOTE_FILE_TOTALS,
    "place-shares": streams_sql.STREAM_PLACE_SHARES,
    "count-progress": streams_sql.STREAM_COUNT_PROGRESS,
    "lead-changes": streams_sql.STREAM_LEAD_CHANGES,
    "distinct-lines": streams_sql.STREAM_DISTINCT_TALLY_LINES,
    "zone-completion": streams_sql.STREAM_ZONE_COMPLETION,
    "geocoded-places": streams_sql.STREAM_GEOCODE_PLACES,
    "latest-corrections": streams_sql.STREAM_LATEST_CORRECTIONS,
    "correction-matches": streams_sql.STREAM_CORRECTION_MATCHES,
}


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def deliver(landing_dir, table_name: str, rows, file_stem) -> None:
    (landing_dir / table_name).mkdir(exist_ok=True)
    pq.write_table(rows, landing_dir / table_name / f"{file_stem}.parquet")


def power_cut(*_, **__):
    raise OSError("power cut")


@pytest.mark.parametrize("name", cli.STREAM_JOBS)
def test_stream_matches_batch_despite_out_of_order_input_and_crashes(
    spark, odd_data, tmp_path, monkeypatch, name
):
    make_job, stream_sources, static_tables = cli.STREAM_JOBS[name]

    def deliver_chunk_and_build_job(chunk_index: int):
        for source in stream_sources:
            rows = pq.read_table(table_path(odd_data, source))
            deliver(
                tmp_path,
                source,
                rows.take(list(range(chunk_index, len(rows), 3))[::-1]),
                chunk_index,
            )
        streams = [
            read_parquet_stream(
                spark, str(tmp_path / source), to_ddl(TABLE_SCHEMAS[source])
            )
            for source in stream_sources
        ]
        job = make_job(
            *streams,
            *read_tables(spark, odd_data, *static_tables),
            str(tmp_path / "out"),
        )
        job.table.max_overlays = 1
        return job

    job = deliver_chunk_and_build_job(2)
    job_failing_after_commit = replace(
        job, apply=lambda *batch: power_cut(job.apply(*batch))
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        job_failing_after_commit.catch_up()

    job = deliver_chunk_and_build_job(0)
    monkeypatch.setattr(job.table._versions, "commit", power_cut)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up()

    job = deliver_chunk_and_build_job(1)
    job.catch_up()
    assert_matches_sql(job.table.read(), REFERENCE_SQL[name], odd_data)
    if name in ("file-totals", "distinct-lines"):
        quarantine = collect_rows(job.table.read_log("quarantine"))
        assert len(set(quarantine)) == len(quarantine) > 0


def test_running_job_deduplicates_across_micro_batches(spark, tmp_path):
    for batch_id, vote_counts in enumerate([(1, 1, 2), (2, None), (1, None, 3)]):
        deliver(
            tmp_path,
            "votes",
            arrow_table("votes", [line("10", votes) for votes in vote_counts]),
            batch_id,
        )
    stream = read_parquet_stream(
        spark,
        str(tmp_path / "votes"),
        to_ddl(TABLE_SCHEMAS["votes"]),
        files_per_batch=1,
    )
    job = count.distinct_lines(stream, str(tmp_path / "out"))
    original_conf = spark.conf.getAll
    query = job.start("100 milliseconds", state_partitions=3)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.table.has_batch(2)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.getAll == original_conf
    assert collect_rows(job.table.read(), "qt_votos") == [(1,), (2,), (3,), (None,)]


def test_resuming_table_without_checkpoint_fails(spark, tmp_path):
    job = count.count_progress(
        read_parquet_stream(spark, str(tmp_path), to_ddl(TABLE_SCHEMAS["votes"])),
        str(tmp_path / "out"),
    )
    job.table.write(spark.range(1), batch_id=0)
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        job.catch_up()
