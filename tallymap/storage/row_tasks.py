"""Python transforms for DataFrames with one row per file or block, where per-row call overhead is negligible."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 1024
_BATCH_BYTES = 4 << 20


def map_rows(
    df: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    schema: str,
    size_col: str | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and append the results as the columns in ``schema``.

    ``size_col`` holds the maximum size of each result in bytes, which limits how many large results are buffered.
    """
    base_schema = df.drop(*drop).schema
    added_schema = StructType.fromDDL(schema)
    base_cols = base_schema.names
    arrow_schema = to_arrow_schema(added_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch[size_col].to_pylist() if size_col else [0] * len(batch)
            results, buffered_bytes = [], 0
            for index, values in enumerate(
                zip(*(batch[name].to_pylist() for name in input_cols))
            ):
                results.append(func(*values))
                buffered_bytes += sizes[index]
                if buffered_bytes >= _BATCH_BYTES or index + 1 == len(batch):
                    base = batch.select(base_cols).slice(
                        index + 1 - len(results), len(results)
                    )
                    yield pa.record_batch(
                        base.columns + to_record_batch(results, arrow_schema).columns,
                        base_cols + arrow_schema.names,
                    )
                    results, buffered_bytes = [], 0

    return df.mapInArrow(map_partition, StructType([*base_schema, *added_schema]))


def map_sorted_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    order: str,
    func: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group's rows through ``func``, sorted by ``order``. Return ``key_cols`` plus its output columns."""
    out_schema = StructType([*df.select(*key_cols).schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(out_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: [row[c] for c in key_cols],
        )
        return to_record_batches(
            ((*key, *result) for key, group in groups for result in func(group)),
            arrow_schema,
        )

    return (
        df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, order)
        .mapInArrow(map_partition, out_schema)
    )


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        _to_arrow_array([row[index] for row in rows], field.type)
        for index, field in enumerate(schema)
    ]
    return pa.record_batch(columns, schema.names)


def _to_arrow_array(values: list, data_type: pa.DataType) -> pa.Array:
    """Build an Arrow array. List values passed as Arrow arrays are never converted to Python objects."""
    if values and isinstance(values[0], pa.Array):
        return pa.ListArray.from_arrays(
            [0, *accumulate(map(len, values))], pa.concat_arrays(values), data_type
        )
    return pa.array(values, data_type)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (to_record_batch(chunk, schema) for chunk in batched(rows, _BATCH_ROWS))


def write_noop(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
