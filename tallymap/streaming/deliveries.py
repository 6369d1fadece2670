"""Running totals computed directly from a stream of raw tally files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.ballots import vote_sum
from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import all_not_null
from tallymap.sources.csv_files import TALLY_LAYOUT, scan_deliveries
from tallymap.storage.batch_table import BatchTable
from tallymap.storage.scratch import materialize
from tallymap.streaming.job import StreamJob

_OPTION_KEY = ["cd_municipio", "ds_cargo", "nr_votavel"]
_FILE_DEDUP_KEY = ["digest", "encoding"]
_TOTAL_COLUMNS = ["files", "lines", "votes"]


def option_totals(deliveries: DataFrame, root: str) -> StreamJob:
    """Aggregate file, line and vote counts per municipality and ballot option.

    Files are deduplicated by content digest and encoding against the table's ``ledger`` log,
    so duplicates are never parsed. Rejected files and lines go to its ``quarantine`` log.
    Totals and logs are committed atomically.
    """
    table = BatchTable(
        deliveries.sparkSession, root, _OPTION_KEY, group=["cd_municipio"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_files_df = batch_df.groupBy(
            F.sha2("content", 256).alias("digest"), "encoding"
        ).agg(F.min("file_id").alias("file_id"))
        if table.exists():
            new_files_df = join_by_key(
                new_files_df, table.read_log("ledger"), _FILE_DEDUP_KEY, "anti"
            )
        new_files_df = materialize(new_files_df)
        scan = scan_deliveries(batch_df, TALLY_LAYOUT, only=new_files_df).stored()
        totals_df = (
            scan.accepted()
            .where(all_not_null(*_OPTION_KEY))
            .groupBy(*_OPTION_KEY)
            .agg(
                F.count_distinct("file_id").alias("files"),
                F.count("*").alias("lines"),
                vote_sum().alias("votes"),
            )
        )
        if table.exists():
            totals_df = (
                totals_df.unionByName(
                    join_by_key(
                        table.read_groups(scan.accepted()),
                        totals_df,
                        _OPTION_KEY,
                        "semi",
                    )
                )
                .groupBy(*_OPTION_KEY)
                .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
            )
        table.write(
            totals_df, batch_id, ledger=new_files_df, quarantine=scan.rejected()
        )

    return StreamJob(deliveries, table, upsert_batch, "append")
