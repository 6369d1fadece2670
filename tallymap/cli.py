"""Run a job or a query. Options can also be read from a file, given as @FILE."""

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
import shlex
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymap import queries
from tallymap.operators.corrections import apply_corrections, corrected_order
from tallymap.operators.geocoding import Box, coverage
from tallymap.plans import (
    districts,
    election_results,
    final_count,
    geocode_lists,
    import_files,
    import_site,
    map_site,
    national_results,
    results_map,
    transcode_files,
)
from tallymap.plans.deliveries import TallyStore
from tallymap.schemas import TABLE_SCHEMAS, to_ddl
from tallymap.session import get_session
from tallymap.sinks.site import Site, compare_manifests
from tallymap.sources.boundaries import BoundaryLayer
from tallymap.sources.tables import empty_table, read_tables
from tallymap.streaming import corrections, count, deliveries
from tallymap.streaming.job import read_parquet_stream

# Maps each streaming job name to (job factory, streaming input tables, static input tables).
STREAM_JOBS = {
    "file-totals": (deliveries.option_totals, ["vote_files"], []),
    "place-shares": (count.place_shares, ["votes"], []),
    "count-progress": (count.count_progress, ["votes"], []),
    "lead-changes": (count.lead_changes, ["votes"], []),
    "distinct-lines": (count.distinct_lines, ["votes"], []),
    "zone-completion": (count.zone_completion, ["votes"], ["section_rolls"]),
    "geocoded-places": (
        count.geocoded_places,
        ["votes"],
        ["gazetteer", "municipalities"],
    ),
    "latest-corrections": (corrections.latest_corrections, ["vote_corrections"], []),
    "correction-matches": (
        corrections.correction_matches,
        ["votes", "vote_corrections"],
        [],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    options["command"](get_session(options.get("master")), options)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the public functions in ``tallymap.queries`` that return a DataFrame, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        if not module.name.endswith("_sql")
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def _build_settings[T](settings_cls: type[T], options: dict) -> T:
    provided_fields = {
        field.name for field in dataclasses.fields(settings_cls)
    } & options.keys()
    return settings_cls(**{name: options[name] for name in provided_fields})


def _results(spark: SparkSession, options: dict) -> None:
    print(
        election_results.run(
            spark, _build_settings(election_results.ElectionSettings, options)
        )
    )


def _geocode(spark: SparkSession, options: dict) -> None:
    if "edges" in options:
        options["box"] = Box(*options["edges"])
    output_dir = geocode_lists.run(
        spark, _build_settings(geocode_lists.GeocodeSettings, options)
    )
    report = coverage(spark.read.parquet(f"{output_dir}/places")).first()
    print(
        f"found {report.successes} of {report.targets} places; {report.retried} needed the retry"
    )
    print(output_dir)


def _national(spark: SparkSession, options: dict) -> None:
    settings = _build_settings(national_results.NationalSettings, options)
    print(national_results.run(spark, settings, options.get("stop_after")).folder)


def _map(spark: SparkSession, options: dict) -> None:
    national_settings = _build_settings(national_results.NationalSettings, options)
    settings = _build_settings(
        results_map.MapSettings, {**options, "results": national_settings}
    )
    print(results_map.run(spark, settings, options.get("stop_after")).folder)


def _site(spark: SparkSession, options: dict) -> None:
    site = Site(spark, options["output"])
    layout = _build_settings(map_site.SiteLayout, options)
    lookup_tables = [
        spark.read.parquet(options[f"{name}_path"])
        for name in ("registry", "municipalities", "gazetteer")
    ]
    for path in options["editions"]:
        map_site.publish(site, spark.read.parquet(path), *lookup_tables, layout)
    for row in site.leftovers().toLocalIterator():
        print(f"stale: {row.path}")


def _deploy(spark: SparkSession, options: dict) -> None:
    site = Site(spark, options["output"])
    layout = _build_settings(map_site.SiteLayout, options)
    order_by = "line_no"
    lines, *lookup_tables = (
        spark.read.parquet(options[f"{name}_path"])
        for name in ("votes", "registry", "municipalities")
    )
    if "corrections" in options:
        lines = apply_corrections(lines, spark.read.parquet(options["corrections"]))
        order_by = corrected_order()
    gazetteer = (
        spark.read.parquet(options["gazetteer_path"])
        if "gazetteer_path" in options
        else None
    )
    old_manifest = site.manifest()
    map_site.deploy(
        site,
        map_site.build_release(lines, *lookup_tables, gazetteer, layout, order_by),
        "repair" in options,
    )
    for action, count in sorted(
        compare_manifests(old_manifest, site.manifest())
        .groupBy("action")
        .count()
        .collect()
    ):
        print(f"{action}: {count}")


def _import_site(spark: SparkSession, options: dict) -> None:
    tables = import_site.run(
        spark, _build_settings(import_site.SiteImportSettings, options)
    )
    print(
        f"imported {tables['records'].count()} records; {tables['faults'].count()} files are faulty"
    )


def _transcode(spark: SparkSession, options: dict) -> None:
    encodings = {
        path: encoding for encoding, *paths in options["sources"] for path in paths
    }
    for row in (
        transcode_files.run(spark, encodings, options["output"])
        .orderBy("file_id")
        .toLocalIterator()
    ):
        print(row.result)


def _districts(spark: SparkSession, options: dict) -> None:
    lines, places = (spark.read.parquet(options[name]) for name in ("votes", "places"))
    results = districts.run(
        lines, places, _build_settings(BoundaryLayer, options), options["output"]
    )
    vote_totals = dict(
        results.groupBy(results["district"].isNull()).sum("votes").collect()
    )
    print(
        f"{vote_totals.get(False, 0)} votes lie in a district and {vote_totals.get(True, 0)} in none"
    )


def _import(spark: SparkSession, options: dict) -> None:
    print(
        f"imported {import_files.run(spark, _build_settings(import_files.ImportSettings, options)).count()} records"
    )


def _final(spark: SparkSession, options: dict) -> None:
    inputs = (
        spark.read.parquet(options[name])
        for name in ("votes", "deliveries", "corrections")
    )
    final_count.run(*inputs, options["output"]).groupBy().sum().show()


def _load(spark: SparkSession, options: dict) -> None:
    store = TallyStore(spark, options["output"])
    seed_path = options.get("votes_path")
    store.initialize(
        spark.read.parquet(seed_path)
        if seed_path
        else empty_table(spark, to_ddl(TABLE_SCHEMAS["votes"]))
    )
    print(f"loaded {store.load(spark.read.parquet(options['deliveries']))} new files")


def _stream(spark: SparkSession, options: dict) -> None:
    job_factory, stream_table_names, static_table_names = STREAM_JOBS[options["job"]]
    streams = [
        read_parquet_stream(
            spark,
            f"{options['inbox']}/{name}",
            to_ddl(TABLE_SCHEMAS[name]),
            options.get("files_per_batch"),
        )
        for name in stream_table_names
    ]
    static_tables = read_tables(
        spark, options.get("data", options["inbox"]), *static_table_names
    )
    job = job_factory(*streams, *static_tables, options["output"])
    job.start(
        options.get("interval"), options.get("state_partitions")
    ).awaitTermination()


def _query(spark: SparkSession, options: dict) -> None:
    result = available_queries()[options["name"]](spark, options["data"])
    if "output" in options:
        result.write.parquet(options["output"])
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallymap", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.convert_arg_line_to_args = lambda line: shlex.split(line, comments=True)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, **kwargs
    ) -> argparse.ArgumentParser:
        # Suppress omitted options so the settings dataclass defaults apply.
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            argument_default=argparse.SUPPRESS,
            **kwargs,
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--output", required=handler is not _query, help="folder to publish under"
        )
        return subparser

    results_parser = add_command(
        "results", _results, "one municipality's map files from raw CSV files"
    )
    national_parser = add_command(
        "national", _national, "every municipality's map files from stored tables"
    )
    map_parser = add_command("map", _map, "the national map files with geocoded places")
    geocode_parser = add_command(
        "geocode", _geocode, "coordinates for JSON place lists"
    )

    for subparser in (results_parser, national_parser, map_parser):
        subparser.add_argument("--votes", dest="votes_path", required=True)
        subparser.add_argument("--registry", dest="registry_path", required=True)
        subparser.add_argument(
            "--offices", nargs="*", help="offices to keep; all by default"
        )
        subparser.add_argument(
            "--precision", type=int, help="decimals of a share; 2 by default"
        )
    for subparser in (national_parser, map_parser):
        subparser.add_argument(
            "--municipalities", dest="municipalities_path", required=True
        )
        subparser.add_argument(
            "--stop-after", metavar="STAGE", help="end early; the next run goes on"
        )
    for subparser in (geocode_parser, map_parser):
        subparser.add_argument("--gazetteer", dest="gazetteer_path", required=True)
        subparser.add_argument(
            "--offset-m", type=float, help="how far a marker may move; 30 by default"
        )
        subparser.add_argument("--seed", type=int)

    results_parser.add_argument("--municipality", required=True)
    results_parser.add_argument(
        "--address-suffix", help="appended to every street address"
    )
    results_parser.add_argument("--separator", help="';' by default")
    results_parser.add_argument("--encoding", help="UTF-8 by default")
    results_parser.add_argument(
        "--strict", action="store_true", help="stop at any rejected line"
    )
    for name in ("--places-name", "--records-template", "--summary-name"):
        results_parser.add_argument(name)

    geocode_parser.add_argument("--lists", dest="lists_path", required=True)
    geocode_parser.add_argument(
        "--municipality", help="whose lists they are, to pick one of --boxes"
    )
    geocode_parser.add_argument(
        "--limit", type=int, help="places to look up per list; 5 by default"
    )
    geocode_parser.add_argument(
        "--all", dest="all_places", action="store_true", help="look up all places"
    )
    box_group = geocode_parser.add_mutually_exclusive_group()
    box_group.add_argument(
        "--box", dest="edges", nargs=4, type=float, metavar=("W", "E", "S", "N")
    )
    box_group.add_argument(
        "--boxes", dest="box", help="a municipalities table with a box for each"
    )
    for name in ("--raw-template", "--cleaned-template"):
        geocode_parser.add_argument(
            name, help="an output's name; {list_name} is that of its input"
        )
    for subparser in (results_parser, geocode_parser):
        subparser.add_argument(
            "--site", help="a folder in which the products are also kept at fixed paths"
        )

    site_parser = add_command(
        "site", _site, "the geocoded map files at fixed paths, replaced by municipality"
    )
    site_parser.add_argument(
        "--votes",
        dest="editions",
        nargs="+",
        required=True,
        help="tally tables, published in turn",
    )
    deploy_parser = add_command(
        "deploy",
        _deploy,
        "the map files as one checked release, sending only those that changed",
    )
    deploy_parser.add_argument("--votes", dest="votes_path", required=True)
    deploy_parser.add_argument(
        "--corrections", help="a table of recount corrections to apply first"
    )
    deploy_parser.add_argument(
        "--repair",
        action="store_true",
        help="send damaged files again instead of failing",
    )
    for subparser in (site_parser, deploy_parser):
        subparser.add_argument("--registry", dest="registry_path", required=True)
        subparser.add_argument(
            "--municipalities", dest="municipalities_path", required=True
        )
        subparser.add_argument(
            "--gazetteer", dest="gazetteer_path", required=subparser is site_parser
        )
        for field in dataclasses.fields(map_site.SiteLayout):
            subparser.add_argument(
                f"--{field.name.replace('_', '-')}",
                metavar="TEMPLATE",
                help=field.default,
            )

    import_site_parser = add_command(
        "import-site",
        _import_site,
        "a published map folder as tables, with its faulty files",
    )
    import_site_parser.add_argument("folder")
    import_site_parser.add_argument(
        "--municipality",
        help="whose site it is, if the templates have no slot for the code",
    )
    import_site_parser.add_argument(
        "--precision", type=int, help="decimals of a share; 2 by default"
    )
    for name in ("summary", "records", "places"):
        import_site_parser.add_argument(
            f"--{name}", metavar="TEMPLATE", help=getattr(map_site.SiteLayout, name)
        )

    transcode_parser = add_command(
        "transcode", _transcode, "UTF-8 copies of files in other encodings"
    )
    source_kwargs = {
        "dest": "sources",
        "action": "append",
        "nargs": "+",
        "metavar": ("ENCODING", "PATH"),
    }
    transcode_parser.add_argument(
        "--from",
        required=True,
        help="an encoding and its files; may be repeated",
        **source_kwargs,
    )

    districts_parser = add_command(
        "districts", _districts, "results by the polygons of a GeoJSON boundary layer"
    )
    districts_parser.add_argument(
        "--boundaries", dest="paths", nargs="+", required=True
    )
    districts_parser.add_argument("--votes", required=True)
    districts_parser.add_argument("--places", required=True)
    numbering_group = districts_parser.add_mutually_exclusive_group()
    numbering_group.add_argument(
        "--district-property", help="holds a district's number; 'district' by default"
    )
    numbering_group.add_argument(
        "--number-in-order", dest="district_property", action="store_const", const=None
    )
    districts_parser.add_argument(
        "--municipality-property",
        help="holds its municipality's code; 'cd_municipio' by default",
    )
    districts_parser.add_argument(
        "--municipality", help="the code of the features that name none"
    )

    import_parser = add_command(
        "import", _import, "loose tally CSV files as a typed table"
    )
    import_parser.add_argument("paths", nargs="+")
    import_parser.add_argument("--separator", help="';' by default")
    import_parser.add_argument("--encoding", help="UTF-8 by default")
    import_parser.add_argument(
        "--strict", action="store_true", help="stop at any rejected record"
    )

    final_parser = add_command(
        "final",
        _final,
        "the complete count, from stored lines, deliveries and corrections",
    )
    for name in ("--votes", "--deliveries", "--corrections"):
        final_parser.add_argument(name, required=True)

    load_parser = add_command(
        "load", _load, "load delivered tally files into a stored tally table"
    )
    load_parser.add_argument("--deliveries", required=True)
    load_parser.add_argument(
        "--votes", dest="votes_path", help="lines that a new table starts with"
    )

    stream_parser = add_command("stream", _stream, "keep a live table up to date")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="holds a folder of arriving files per table"
    )
    stream_parser.add_argument(
        "--data", help="folder of the tables that stand still; else the inbox"
    )
    stream_parser.add_argument(
        "--interval", help="such as '30 seconds'; without it, catch up and stop"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--state-partitions", type=int, help="fixed by the job's first start"
    )

    queries_by_name = available_queries()
    query_parser = add_command(
        "query",
        _query,
        "run a ready-made query over a folder of tables",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}: {function.__doc__}" for name, function in queries_by_name.items()
        ),
    )
    query_parser.add_argument("name", choices=queries_by_name, metavar="NAME")
    query_parser.add_argument("--data", required=True)
    return parser
