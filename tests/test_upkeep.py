"""Test that loads, corrections and merges are idempotent and order-independent."""

from pyspark.sql import functions as F
from tallymap.plans import corrections, registers
from tallymap.plans.deliveries import TallyStore
from tallymap.sources.tables import read_tables
from tallymap.storage.versions import read_published
from tests.support import at, line, place, collect_rows, table


def change(
    number: str, votes: int | None, hour: int, op: str = "set", **overrides
) -> dict:
    fields = {
        name: value
        for name, value in line(number, votes, **overrides).items()
        if name != "counted_at"
    }
    return fields | {"op": op, "issued_at": at(hour, day=6)}


def test_loading_deliveries_is_idempotent_and_order_independent(
    spark, odd_data, tmp_path
):
    lines, deliveries = read_tables(spark, odd_data, "votes", "vote_files")
    bulk_store, incremental_store = (
        TallyStore(spark, str(tmp_path / name)) for name in ("a", "b")
    )
    for store in (bulk_store, incremental_store, incremental_store):
        store.initialize(lines)
    bulk_store.load(deliveries)
    recent_file_count = incremental_store.load(
        deliveries.where(F.col("sent_at") >= at(1, day=6))
    )
    assert (
        incremental_store.load(deliveries) == deliveries.count() - recent_file_count > 0
    )
    assert incremental_store.load(deliveries) == 0

    for reader in (TallyStore.lines, TallyStore.loaded_files, TallyStore.quarantine):
        assert collect_rows(reader(incremental_store)) == collect_rows(
            reader(bulk_store)
        )
    reasons = {reason for (reason,) in collect_rows(bulk_store.quarantine(), "reason")}
    assert reasons == {
        "empty",
        "undecodable",
        "missing_columns",
        "bad_shape",
        "bad_count",
        "incomplete_section",
    }


def test_latest_correction_replaces_all_lines_with_matching_key(spark, tmp_path):
    lines = table(
        spark,
        "votes",
        [line("10", 1), line("10", 2), line("22", 3), line("35", 4, nr_zona=None)],
    )
    change_feed = table(
        spark,
        "vote_corrections",
        [
            change("10", 7, hour=9),
            change("10", None, hour=9),
            change("10", 8, hour=8),
            change("22", None, hour=8, op="delete"),
            change("35", 9, hour=8, nr_zona=None),
            change("40", 5, hour=8),
        ],
    )
    root = str(tmp_path)
    first_run = corrections.publish_corrected_lines(
        lines, change_feed.union(change_feed), root
    )
    assert collect_rows(
        first_run, "nr_votavel", "line_no", "change_id", "qt_votos"
    ) == [
        ("10", None, 2, None),
        ("35", 4, None, 4),
        ("40", None, 6, 5),
    ]
    assert collect_rows(
        corrections.publish_corrected_lines(first_run, change_feed, root)
    ) == collect_rows(first_run)
    assert collect_rows(read_published(spark, root, "quarantine"), "change_id") == [
        (5,)
    ]


def test_registry_merge_is_idempotent(spark, odd_data, tmp_path):
    registry, deliveries = read_tables(spark, odd_data, "candidates", "registry_files")
    first_run = registers.publish_registry(registry, deliveries, str(tmp_path))
    missing_key_df = read_published(spark, str(tmp_path), "keyless")
    assert collect_rows(missing_key_df.select(F.isnull("file_id")).distinct()) == [
        (False,),
        (True,),
    ]

    second_run = registers.publish_registry(first_run, deliveries, str(tmp_path))
    assert collect_rows(second_run.drop("outcome")) == collect_rows(
        first_run.drop("outcome")
    )
    assert set(collect_rows(second_run, "outcome")) == {("kept",), ("unchanged",)}


def test_new_place_ids_start_after_max_id_and_are_stable_on_rerun(spark, tmp_path):
    places = table(
        spark,
        "places",
        [place(1.0, 2.0, "A", location_id=40), place(None, None, "OLD")],
    )
    lines = table(
        spark, "votes", [line("10", 1, name) for name in ("b", "A", "Z", "Z", None)]
    )
    first_run = registers.publish_place_register(places, lines, str(tmp_path))
    assert collect_rows(first_run, "location_id", "name", "lat", "status") == [
        (2, "OLD", None, "unused"),
        (40, "A", 1.0, "in_use"),
        (41, "Z", None, "new"),
        (42, "b", None, "new"),
    ]
    second_run = registers.publish_place_register(first_run, lines, str(tmp_path))
    assert collect_rows(second_run.drop("status")) == collect_rows(
        first_run.drop("status")
    )
