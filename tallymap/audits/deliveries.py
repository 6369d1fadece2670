"""Data quality checks for delivered tally files, run before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.ballots import vote_sum
from tallymap.operators.joins import join_by_key
from tallymap.sources.csv_files import BAD_COUNT, BAD_SHAPE, CsvScan


def build_file_report(deliveries: DataFrame, scan: CsvScan) -> DataFrame:
    """Build a report with one row per file in ``deliveries``, using the parsed rows in ``scan``.

    Each row has the file's status, line counts by validation result, vote total and, for duplicates,
    the first identical file. Files are compared by SHA-256 digest to avoid shuffling their content.
    """
    reason = F.col("reason")
    metrics = {
        "accepted": F.count_if(reason.isNull()),
        "bad_shape": F.count_if(reason == BAD_SHAPE),
        "bad_count": F.count_if(reason == BAD_COUNT),
        "votes": vote_sum(reason.isNull()),
    }
    file_stats = scan.rows.groupBy(
        "file_id", F.when(F.isnull("line_no"), reason).alias("status")
    ).agg(*(metric.alias(name) for name, metric in metrics.items()))
    digests = deliveries.select("file_id", F.sha2("content", 256).alias("digest"))
    originals = digests.groupBy("digest").agg(F.min("file_id").alias("original"))
    return (
        join_by_key(digests, originals, ["digest"])
        .join(file_stats, "file_id", "left")
        .fillna({"status": "ok", **dict.fromkeys(metrics, 0)})
        .select(
            "file_id",
            "status",
            *metrics,
            F.nullif("original", "file_id").alias("duplicate_of")
        )
    )
