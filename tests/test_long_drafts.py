import pytest
from pyspark.sql import functions as F

from tallymap.sinks.drafts import Drafts, FileFraming
from tallymap.storage.folders import Folder


@pytest.mark.parametrize("stretches", [1, 3])
def test_large_staged_chunks_use_little_disk_space_until_published(
    spark, tmp_path, stretches
):
    payload = F.rpad(F.col("id").cast("string"), 200, ".").cast("binary")
    entries_df = spark.range(30_000, numPartitions=stretches).select(
        F.lit("long.txt").alias("path"),
        F.col("id").alias("serial"),
        payload.alias("entry"),
    )
    expected = "[" + ",".join(str(i).ljust(200, ".") for i in range(30_000)) + "]"
    with Drafts(Folder.make(spark, str(tmp_path))) as drafts:
        staged_df = drafts.write(entries_df, FileFraming("[", ",", "]"), publish=True)
        assert (
            sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
            < len(expected) / 10
        )
        assert [(row.entries, row.size) for row in staged_df.collect()] == [
            (30_000, len(expected))
        ]
    assert (tmp_path / "long.txt").read_text() == expected
