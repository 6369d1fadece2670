"""Exact token counts for documents of any length, using overlap resynchronization.

Long texts are split into overlapping chunks, which separate tasks tokenize with offsets. Adjacent chunks
are spliced after a token span that appears at the same offsets in both. The splice is guaranteed to be
exact because each model type reports only spans that are safe splice points. If any chunk boundary has
no shared span, the text is retried with a larger overlap.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.arrays import text_slices
from tallymap.llm.frames import unused_column_name
from tallymap.llm.text import text_or_empty
from tallymap.session import shuffle_partitions
from tallymap.storage.scratch import stage_table

_WIDENING = 8
# Schema of the tokens in an overlap region. ``count`` is the token's 1-based position in its chunk.
_EDGE = "array<struct<start: bigint, stop: bigint, count: bigint>>"


class TokenModel(Protocol):
    """Common interface of ``PieceModel`` and ``ByteModel``. Each function is built once per task."""

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a full text."""

    def normalizer(self) -> Callable[[str], str]:
        """Return a function that normalizes a full text before chunking."""

    def splice_points(self) -> Callable[[str], list[tuple[int, int]]]:
        """Return a function that gives the character span of each token in a chunk.

        A span is empty if splicing after that token is unsafe.
        """


def count_tokens(
    docs: DataFrame, model: TokenModel, chunk_chars: int = 32_768, overlap: int = 32
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for each full ``text``, excluding BOS and EOS tokens.

    Null text is treated as empty. Rows are counted independently and need no id. Chunks extend ``overlap``
    characters on each side; neither ``chunk_chars`` nor ``overlap`` affects the counts, at any text length.
    Duplicate rows get equal counts, empty input returns no rows, and all other columns pass through.
    """
    # Fail fast if the model does not support splicing, rather than in a task on the first long text.
    model.splice_points()
    if not 0 < 2 * overlap <= chunk_chars:
        raise ValueError("overlap must be positive and at most half of chunk_chars")
    text = text_or_empty()
    temp_col = unused_column_name(docs)
    docs_with_size = docs.withColumn("n_bytes", F.octet_length(text).cast("long"))
    is_long = F.col("n_bytes") > chunk_chars
    short_docs = docs_with_size.where(~is_long).withColumn(
        "n_tokens", _count_whole_text_tokens(text, model)
    )

    long_docs = docs_with_size.where(is_long).select(
        F.monotonically_increasing_id().alias("doc"), F.struct("*").alias("row")
    )
    long_docs = stage_table(long_docs, "long-documents")
    counts = _count_chunked_tokens(
        long_docs.select("doc", "row.text"), model, chunk_chars, overlap
    )
    spliced_docs = long_docs.join(counts, "doc").select(
        "row.*", F.col("n_tokens").alias(temp_col)
    )
    return short_docs.union(
        spliced_docs.withColumn("n_tokens", F.col(temp_col)).drop(temp_col)
    )


def _count_whole_text_tokens(text: Column, model: TokenModel) -> Column:
    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = model.counter()
        for texts in batches:
            yield pa.array((count_fn(text.as_py()) for text in texts), pa.int64())

    return count(text)


def _count_chunked_tokens(
    pending_docs: DataFrame, model: TokenModel, chunk_chars: int, overlap: int
) -> DataFrame:
    """Count tokens by chunk, retrying with a larger overlap until every chunk boundary aligns.

    The chunk size grows with the overlap, so in the worst case a document becomes a single chunk.
    """
    aligned_counts = []
    while True:
        chunks = (
            pending_docs.mapInArrow(
                partial(_split_into_chunks, model, chunk_chars, overlap),
                "doc bigint, chunk bigint, text string",
            )
            .repartition(shuffle_partitions(pending_docs.sparkSession), "doc", "chunk")
            .mapInArrow(
                partial(_encode_chunks, model, chunk_chars, overlap),
                f"doc bigint, chunk bigint, n_tokens bigint, head {_EDGE}, tail {_EDGE}",
            )
        )
        counts = stage_table(
            _splice(stage_table(chunks, "encoded-chunks")), "spliced-counts"
        )
        aligned_counts.append(counts.where("aligned").select("doc", "n_tokens"))
        unaligned_docs = counts.where(~F.col("aligned"))
        if unaligned_docs.isEmpty():
            return reduce(DataFrame.union, aligned_counts)
        pending_docs = pending_docs.join(unaligned_docs, "doc", "left_semi")
        overlap *= _WIDENING
        chunk_chars = max(chunk_chars, 2 * overlap)


def _splice(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document without double-counting overlaps.

    At each boundary, the left chunk drops its tokens after the shared token, and the right chunk drops
    its tokens up to and including it.
    """
    prev_chunks = chunks.select(
        "doc",
        (F.col("chunk") + 1).alias("chunk"),
        "tail",
        F.col("n_tokens").alias("n_before"),
    )

    def map_spans_to_counts(overlap_col: str) -> Column:
        return F.map_from_arrays(
            F.transform(overlap_col, lambda token: token.dropFields("count")),
            F.col(overlap_col)["count"],
        )

    head = map_spans_to_counts("head")
    tail = map_spans_to_counts("tail")
    shared_span = F.get(F.array_intersect(F.map_keys(head), F.map_keys(tail)), 0)
    n_dropped = F.when(F.col("chunk") == 0, 0).otherwise(
        F.col("n_before") - tail[shared_span] + head[shared_span]
    )
    return (
        chunks.drop("tail")
        .join(prev_chunks, ["doc", "chunk"], "left")
        .select("doc", (F.col("n_tokens") - n_dropped).alias("added"))
        .groupBy("doc")
        .agg(
            F.sum("added").alias("n_tokens"),
            F.bool_and(F.col("added").isNotNull()).alias("aligned"),
        )
    )


def _split_into_chunks(
    model: TokenModel, size: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Normalize each text and split it into overlapping chunks.

    Normalization can depend on context, so it is applied to the full text in one linear pass.
    """
    normalize = model.normalizer()
    for batch in batches:
        for doc_id, text in zip(batch["doc"].to_pylist(), batch["text"]):
            text = normalize(text.as_py())
            starts = range(0, max(len(text) - overlap, 1), size)
            chunks = [
                text[max(start - overlap, 0) : start + size + overlap]
                for start in starts
            ]
            yield pa.record_batch(
                {
                    "doc": [doc_id] * len(chunks),
                    "chunk": range(len(chunks)),
                    "text": chunks,
                }
            )


def _encode_chunks(
    model: TokenModel, size: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    splice_points = model.splice_points()
    overlap_type = pa.list_(
        pa.struct({"start": pa.int64(), "stop": pa.int64(), "count": pa.int64()})
    )

    def encode_chunk(chunk_idx: int, text: str) -> tuple[int, list, list]:
        spans = splice_points(text)
        offset = max(chunk_idx * size - overlap, 0)

        def get_overlap_tokens(boundary: int) -> list[tuple[int, int, int]]:
            low = boundary - overlap - offset
            high = boundary + overlap - offset
            return [
                (offset + start, offset + stop, count)
                for count, (start, stop) in enumerate(spans, 1)
                if low <= start < stop <= high
            ]

        return (
            len(spans),
            get_overlap_tokens(chunk_idx * size),
            get_overlap_tokens((chunk_idx + 1) * size),
        )

    for batch in batches:
        for sub_batch in map(batch.__getitem__, text_slices(batch["text"])):
            counts, heads, tails = zip(
                *map(
                    encode_chunk,
                    sub_batch["chunk"].to_pylist(),
                    sub_batch["text"].to_pylist(),
                )
            )
            token_cols = {
                "n_tokens": counts,
                "head": pa.array(heads, overlap_type),
                "tail": pa.array(tails, overlap_type),
            }
            yield pa.record_batch(
                {"doc": sub_batch["doc"], "chunk": sub_batch["chunk"], **token_cols}
            )
