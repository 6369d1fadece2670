"""Small test corpora and helpers. All texts defined here are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_rows, sample_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "two  words",
    "\tTabs\x0band\x0cfeeds\r\nand returns\r",
    "no\u00a0break\u2003em\u0085next\x1cseparator",
    "ÀÉÎ İstanbul STRASSE ß ΣΊΣΥΦΟΣ",
    "漢字とかな 🙂🙂 \U0001d518 e\u0301",
    "nul\x00byte <s> </s> <unk> \ufffd",
]
# Names that the operators use for their own intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "_result _result_ _RESULT__ key row n_rows salt label features raw prediction probability fold pattern size "
    "draw bucket block shard chunk doc cell id weight gram window positions sources group count a.b"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return frame(spark, rows, {"doc_id": pa.int64(), "text": pa.string()}).repartition(
        num_partitions
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: dict) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
    )


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns named after intermediate and output columns, each holding its own name."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in (*COLLIDING_COLUMN_NAMES, *output_columns)
            if name not in df.columns
        }
    )


def assert_colliding_columns_preserved(result_df: DataFrame) -> None:
    row = result_df.first()
    assert len(result_df.columns) == len(set(result_df.columns))
    assert [row[name] for name in COLLIDING_COLUMN_NAMES] == COLLIDING_COLUMN_NAMES


def prose(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ren", "tu", "vas", "é", "ñor", "shi", "pel"]
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sample_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{sample_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def connected_components(nodes: Sequence, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    actual = result_df.toArrow()
    expected = pa.table(connection.sql(sql))
    assert actual.column_names == expected.column_names
    assert_rows(collect_rows(actual), collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
