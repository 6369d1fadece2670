"""Test that ballot names are shuffled only when a label needs them. All names are synthetic."""

from hashlib import shake_128

import pytest

from tallymap.operators import labels
from tallymap.operators import results as operators
from tallymap.queries import result_steps, results
from tests.support import (
    assert_rows,
    line,
    municipality,
    collect_rows,
    table,
    write_tables,
)
from tests.test_data_movement import total

LINES, NAME_BYTES = 200, 2000


def party(number: str | None, acronym: str | None = "P", town: str = "001") -> dict:
    return {"sg_ue": town, "nr_partido": number, "sg_partido": acronym}


def test_ballot_name_is_preserved_when_party_label_is_missing(spark, monkeypatch):
    parties = [
        party("10"),
        party("20"),
        party("20", None),
        party("30", town="002"),
        party(None),
        party("40"),
    ]
    numbers = ["10", "10123", "20", "30", "1", "0,", ",4", "", None]
    lines_df = table(spark, "votes", [line(n, 1) for n in numbers])
    registry_df = table(spark, "candidates", parties)
    pruned_df = labels.without_unshown_names(lines_df, registry_df)
    assert collect_rows(pruned_df.where("nm_votavel IS NULL"), "nr_votavel") == [
        ("10",),
        ("10123",),
    ]
    assert_rows(
        *(
            collect_rows(labels.with_labels(df, registry_df).drop("nm_votavel"))
            for df in (pruned_df, lines_df)
        )
    )
    monkeypatch.setattr(labels, "MAX_BROADCAST_MUNICIPALITIES", 1)
    assert labels.without_unshown_names(lines_df, registry_df) is lines_df


def test_omitting_ballot_names_leaves_other_columns_unchanged(spark, odd_data):
    named_df, unnamed_df = (
        results.compute_all(spark, odd_data, ballot_names=flag).rows
        for flag in (True, False)
    )
    assert_rows(collect_rows(unnamed_df), collect_rows(named_df.drop("nm_votavel")))


@pytest.fixture(scope="module")
def long_names(tmp_path_factory) -> str:
    names = (shake_128(bytes(i)).hexdigest(NAME_BYTES // 2) for i in range(LINES))
    votes = [line(str(10_000 + i), 1, nm_votavel=name) for i, name in enumerate(names)]
    folder = tmp_path_factory.mktemp("names")
    return write_tables(
        folder, votes=votes, candidates=[party("10")], municipalities=[municipality()]
    )


class StopAtTallies(Exception):
    """Raised to abort a query at the tally stage and report the shuffle bytes written."""


@pytest.mark.parametrize(
    "query",
    [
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
def test_tally_shuffle_excludes_ballot_names_of_labelled_parties(
    spark, long_names, monkeypatch, query
):
    def measure_and_abort(tallies_df, _):
        raise StopAtTallies(total(tallies_df, "Exchange", "shuffleBytesWritten"))

    monkeypatch.setattr(operators, "stage_table", measure_and_abort)
    with pytest.raises(StopAtTallies) as exc_info:
        query(spark, long_names)
    assert 0 < exc_info.value.args[0] < LINES * NAME_BYTES / 10
