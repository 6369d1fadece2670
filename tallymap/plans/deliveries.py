"""Load delivered tally files into the stored tally table.

A delivered section overwrites that section's existing lines, unless they came from a file that was
sent later. The result is therefore independent of load order and batching.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import all_not_null
from tallymap.operators.ranking import top_n_per_group
from tallymap.schemas import SECTION_KEY, TABLE_SCHEMAS, to_ddl
from tallymap.sources.csv_files import (
    FILE_COLUMNS,
    TALLY_LAYOUT,
    CsvScan,
    scan_deliveries,
)
from tallymap.sources.tables import empty_table
from tallymap.storage.batch_table import BatchTable
from tallymap.storage.scratch import materialize

_SOURCE_COLUMNS = {"source_file_id": "bigint", "source_sent_at": "timestamp"}
_STORED_COLUMNS = {**TABLE_SCHEMAS["votes"], **_SOURCE_COLUMNS}
_LEDGER_SCHEMA = to_ddl(
    {name: TABLE_SCHEMAS["vote_files"][name] for name in FILE_COLUMNS}
)
_QUARANTINE_SCHEMA = (
    "file_id bigint, file_name string, line_no bigint, reason string, text string"
)


class TallyStore:
    """Storage for tally lines with their source file, a ledger of loaded files and a quarantine table.

    A load commits to all three atomically, so a file is never partially loaded.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = BatchTable(spark, root, SECTION_KEY, sparse=True)

    def initialize(self, lines: DataFrame) -> None:
        """Start from ``lines``, which may be empty. Does nothing if the store already exists."""
        if not self._table.exists():
            ledger, quarantine = (
                empty_table(lines.sparkSession, schema)
                for schema in (_LEDGER_SCHEMA, _QUARANTINE_SCHEMA)
            )
            self._table.write(
                to_storage_schema(lines), ledger=ledger, quarantine=quarantine
            )

    def lines(self) -> DataFrame:
        """Return the merged table. For delivered lines, ``line_no`` is the line number in the source file."""
        return self._table.read()

    def loaded_files(self) -> DataFrame:
        return self._table.read_log("ledger")

    def quarantine(self) -> DataFrame:
        return self._table.read_log("quarantine")

    def load(self, deliveries: DataFrame) -> int:
        """Load the files that are not yet in the ledger, and return the number of files loaded."""
        new_files = materialize(
            deliveries.select(*FILE_COLUMNS).join(
                self.loaded_files(), "file_id", "anti"
            )
        )
        file_count, min_file_id, max_file_id = new_files.agg(
            F.count("*"), F.min("file_id"), F.max("file_id")
        ).first()
        if not file_count:
            return 0

        # File ids increase in arrival order, so this range filter prunes previously loaded history from the scan.
        recent_deliveries = deliveries.where(
            F.col("file_id").between(min_file_id, max_file_id)
        )
        scan = scan_deliveries(recent_deliveries, TALLY_LAYOUT, only=new_files).stored()
        latest_lines = filter_latest_sections(
            get_incoming_lines(scan), self.lines().where(all_not_null("source_file_id"))
        )
        self._table.write(latest_lines, ledger=new_files, quarantine=set_aside(scan))
        return file_count


def get_incoming_lines(scan: CsvScan) -> DataFrame:
    """Return the accepted lines that have a complete section key, with their source file columns."""
    lines = scan.accepted("sent_at").where(all_not_null(*SECTION_KEY))
    return to_storage_schema(
        lines.withColumnsRenamed(
            {"file_id": "source_file_id", "sent_at": "source_sent_at"}
        )
    )


def filter_latest_sections(
    incoming: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Keep the ``incoming`` lines from each section's most recently sent file, across ``incoming`` and ``existing``."""
    section_files = (
        (incoming if existing is None else incoming.unionByName(existing))
        .select(*SECTION_KEY, *_SOURCE_COLUMNS)
        .distinct()
    )
    latest_files = top_n_per_group(
        section_files,
        SECTION_KEY,
        [F.desc("source_sent_at"), F.desc("source_file_id")],
        1,
    )
    return join_by_key(incoming, latest_files, [*SECTION_KEY, "source_file_id"], "semi")


def set_aside(scan: CsvScan) -> DataFrame:
    """Return the quarantine records: rejected files and lines, and lines with an incomplete section key."""
    return scan.rejected().unionByName(_get_incomplete_section_lines(scan))


def to_storage_schema(lines: DataFrame) -> DataFrame:
    return lines.select(
        *(
            name if name in lines.columns else F.lit(None).cast(data_type).alias(name)
            for name, data_type in _STORED_COLUMNS.items()
        )
    )


def _get_incomplete_section_lines(scan: CsvScan) -> DataFrame:
    return (
        scan.accepted("file_name")
        .where(~all_not_null(*SECTION_KEY))
        .select(
            "file_id",
            "file_name",
            "line_no",
            F.lit("incomplete_section").alias("reason"),
            F.to_json(F.struct(*TALLY_LAYOUT.columns)).alias("text"),
        )
    )
