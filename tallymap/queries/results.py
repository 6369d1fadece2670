"""Queries that compute the election results and publish the output files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.functions.ballots import COUNCIL
from tallymap.operators import labels, results
from tallymap.operators.corrections import apply_corrections, corrected_order
from tallymap.operators.lines import filter_by_municipality
from tallymap.plans import election_results, map_site, national_results, results_map
from tallymap.schemas import CANDIDATE_KEY
from tallymap.session import run_concurrently
from tallymap.sinks import products
from tallymap.sinks.site import Site, compare_manifests
from tallymap.sources.tables import read_table, read_tables, table_path
from tallymap.storage import files
from tallymap.storage.scratch import scratch_folder
from tallymap.storage.versions import VersionStore, publish

# Municipality code used when the caller does not specify one.
DEFAULT_MUNICIPALITY = "60011"


def compute_all(
    spark: SparkSession, data_dir: str, ballot_names: bool = True
) -> results.Results:
    """Compute the results for every municipality, with all offices combined."""
    input_dfs = read_tables(spark, data_dir, "votes", "candidates", "municipalities")
    return results.compute_results(*input_dfs, ballot_names=ballot_names)


def candidate_place_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each candidate's votes, labels and share of the valid vote at each polling place."""
    output = output or scratch_folder(spark, "results")
    return publish(output, results=compute_all(spark, data_dir).rows)["results"]


def office_results(
    spark: SparkSession, data_dir: str, offices: Sequence[str] | None = (COUNCIL,)
) -> DataFrame:
    """Compute votes and shares within the given offices, instead of across all contests."""
    return results.compute_office_results(read_table(spark, data_dir, "votes"), offices)


def ballot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ballot option with the candidate and party labels displayed on the map."""
    votes_df, registry_df = read_tables(spark, data_dir, "votes", "candidates")
    return labels.with_labels(labels.get_ballot_options(votes_df), registry_df)


def place_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign IDs to each municipality's polling places and publish them as lists ready for geocoding."""
    directory_df = results.build_directory_from_lines(
        *read_tables(spark, data_dir, "votes", "municipalities")
    )
    with VersionStore(
        spark, output or scratch_folder(spark, "place-lists")
    ).new() as version_dir:
        products.write_place_lists(directory_df, version_dir, products.place_record())
    return directory_df


def location_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each polling place's first-round location ID to its runoff location ID."""
    municipalities_df, *round_dfs = read_tables(
        spark, data_dir, "municipalities", "votes", "runoff_votes"
    )
    return results.build_crosswalk(
        *(results.build_directory_from_lines(df, municipalities_df) for df in round_dfs)
    )


def export_candidate_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one JSON array of votes and shares per candidate, and read the arrays back."""
    with VersionStore(
        spark, output or scratch_folder(spark, "records")
    ).new() as version_dir:
        products.write_candidate_records(
            compute_all(spark, data_dir, ballot_names=False).rows, version_dir
        )
    arrays_df = products.read_candidate_arrays(spark, version_dir)
    return arrays_df.select(
        *CANDIDATE_KEY,
        F.size("records").cast("bigint").alias("record_count"),
        "records"
    )


def candidate_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the CSV summaries used by the map's candidate picker, and read them back."""
    summary_df = results.summarize_candidates(
        compute_all(spark, data_dir, ballot_names=False).rows
    )
    with VersionStore(
        spark, output or scratch_folder(spark, "summaries")
    ).new() as version_dir:
        products.write_summaries(summary_df, version_dir)
    return products.read_summaries(spark, version_dir).drop("path")


def election_results_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    municipality: str = DEFAULT_MUNICIPALITY,
) -> DataFrame:
    """Publish one municipality's map files from the raw input files, and read its summary back."""
    settings = election_results.ElectionSettings(
        votes_path=table_path(data_dir, "vote_files"),
        registry_path=table_path(data_dir, "registry_files"),
        output=output or scratch_folder(spark, "election"),
        municipality=municipality,
        address_suffix=address_suffix(spark, data_dir, municipality),
    )
    election_results.run(spark, settings)
    return election_results.read_summary(spark, settings)


def national_results_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every municipality's map files, stopping and resuming midway, and return record counts."""
    settings = _national_settings(data_dir, output or scratch_folder(spark, "national"))
    national_results.run(spark, settings, stop_after="place_lists")
    return national_results.count_published_records(
        national_results.run(spark, settings)
    )


def results_map_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full map bundle, and return its polling places with coordinates and valid votes."""
    settings = results_map.MapSettings(
        _national_settings(data_dir, output or scratch_folder(spark, "map")),
        table_path(data_dir, "gazetteer"),
    )
    return results_map.located_places(results_map.run(spark, settings)).select(
        "cd_municipio",
        "location_id",
        "name",
        "valid_votes",
        F.col("base_lat").alias("found_lat"),
        F.col("base_lon").alias("found_lon"),
        "moved",
        "lat",
        "lon",
    )


def republish_site_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the first round and then the runoffs at fixed paths, and list the site's files after each."""
    site = Site(spark, output or scratch_folder(spark, "site"))
    inventory_dfs = []
    lookup_dfs = read_tables(
        spark, data_dir, "candidates", "municipalities", "gazetteer"
    )
    for edition, votes_df in enumerate(
        read_tables(spark, data_dir, "votes", "runoff_votes"), start=1
    ):
        map_site.publish(site, votes_df, *lookup_dfs)
        inventory_dfs.append(
            map_site.inventory(site).select(F.lit(edition).alias("edition"), "*")
        )
    return inventory_dfs[0].union(inventory_dfs[1])


def deploy_site_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deploy the initial count and then the recount, and return the action applied to each file.

    The recount deployment is stopped midway and resumed.
    """
    votes_df, corrections_df, *lookup_dfs = read_tables(
        spark, data_dir, "votes", "vote_corrections", "candidates", "municipalities"
    )
    site_dir = output or files.mount(spark, scratch_folder(spark, "site"))

    def deploy_initial_count() -> DataFrame:
        site = Site(spark, site_dir)
        map_site.deploy(site, map_site.build_release(votes_df, *lookup_dfs))
        return site.manifest()

    build_recount = partial(
        map_site.build_release,
        apply_corrections(votes_df, corrections_df),
        *lookup_dfs,
        order=corrected_order()
    )
    initial_manifest_df, recount_release = run_concurrently(
        spark, [deploy_initial_count, build_recount]
    )
    map_site.deploy(Site(spark, site_dir), recount_release, stop_after="records")
    resumed_site = Site(spark, site_dir)
    map_site.deploy(resumed_site, recount_release)
    actions_df = compare_manifests(initial_manifest_df, resumed_site.manifest())
    return actions_df.join(
        map_site.inventory(resumed_site).drop("located"), "path", "left"
    )


def address_suffix(spark: SparkSession, data_dir: str, municipality: str) -> str:
    """Return the municipality's street address suffix, or an empty string for an unknown municipality."""
    row = filter_by_municipality(
        read_table(spark, data_dir, "municipalities"), municipality
    ).first()
    return row.address_suffix if row else ""


def _national_settings(data_dir: str, output: str) -> national_results.NationalSettings:
    input_paths = (
        table_path(data_dir, name) for name in ("votes", "candidates", "municipalities")
    )
    return national_results.NationalSettings(*input_paths, output)
