from pyspark.sql import functions as F

from tallymap.llm.frames import salted_lookup_join


def test_salted_join_spreads_hot_key_across_partitions_and_matches_every_row(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(24_000).withColumn(
        "key", F.when(F.col("id") % 2 == 1, F.col("id"))
    )
    lookup_df = skewed_df.groupBy("key").agg(F.count("*").alias("n_rows"))
    joined_df = salted_lookup_join(
        skewed_df, F.col("key"), lookup_df, "found", F.col("id")
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id(), "found.n_rows").count().collect()
    )
    hot_key_counts = [
        count for _, n_rows, count in partition_counts if n_rows == 12_000
    ]
    assert (
        sum(hot_key_counts)
        == sum(count for _, n_rows, count in partition_counts if n_rows == 1)
        == 12_000
    )
    assert max(hot_key_counts) <= 12_000 / 2
