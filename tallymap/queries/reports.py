"""Map and report queries that do not require coordinates."""

from pyspark.sql import DataFrame, SparkSession

from tallymap.analytics import candidates, legends, places, races, rivals
from tallymap.sources.tables import read_table, read_tables


def place_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading candidate, runner-up and margin per place and office."""
    return places.find_winners(read_table(spark, data_dir, "votes"))


def party_shares_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's candidate votes, list votes and vote share per place and office."""
    return places.compute_party_shares(
        *read_tables(spark, data_dir, "votes", "candidates")
    )


def turnout_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnout per place as ballots cast relative to registered voters."""
    return places.turnout(*read_tables(spark, data_dir, "votes", "section_rolls"))


def runoff_swing_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each finalist's change in vote share from the first round to the runoff, per place."""
    return places.compute_runoff_swing(
        *read_tables(spark, data_dir, "votes", "runoff_votes")
    )


def split_ticket_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate split-ticket voting between the mayoral and council races per place."""
    return places.estimate_split_tickets(read_table(spark, data_dir, "votes"))


def candidate_strongholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's top ten places by vote share."""
    return candidates.find_strongholds(read_table(spark, data_dir, "votes"))


def candidate_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each candidate's vote concentration and dominance across places."""
    return candidates.compute_vote_concentration(read_table(spark, data_dir, "votes"))


def heavily_voted_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return council candidates with at least 2% of their municipality's candidate votes."""
    return candidates.find_high_share_candidates(read_table(spark, data_dir, "votes"))


def candidate_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each council candidate's five most similar rivals by geographic vote distribution."""
    return rivals.find_closest_rivals(read_table(spark, data_dir, "votes"))


def ballot_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up valid, blank and spoiled votes per office to zone, municipality, state and national level."""
    return races.compute_ballot_totals(read_table(spark, data_dir, "votes"))


def mayoral_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mayoral race's winner and how it was decided, or mark it as undecided."""
    return races.mayoral_outcomes(
        *read_tables(spark, data_dir, "votes", "runoff_votes")
    )


def council_seat_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate council seats by the highest averages method and identify the elected candidates."""
    return races.council_seats(*read_tables(spark, data_dir, "votes", "municipalities"))


def share_legend_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five quantile colour classes for each candidate's map."""
    return legends.compute_quantile_bands(read_table(spark, data_dir, "votes"))


def natural_breaks_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five natural-breaks colour classes for each municipality's map of blank and spoiled votes."""
    return legends.compute_invalid_vote_bands(read_table(spark, data_dir, "votes"))
