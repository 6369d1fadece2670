"""Parse raw tally and registry CSV files by column name into typed rows, quarantining invalid input.

Spark's CSV reader assumes one schema and encoding for all files, silently replaces undecodable
bytes and does not report line numbers. Deliveries vary by file and every rejected line must be
traceable, so fields are split here using built-in expressions. Deliveries have one record per
line; in standalone files, quoted fields may contain line breaks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap import schemas
from tallymap.operators.joins import broadcast_if_small
from tallymap.sources.csv_records import find_records
from tallymap.sources.listing import FileSet, open_files
from tallymap.sources.tables import ensure_parallelism
from tallymap.storage.scratch import scratch_folder, stage_table
from tallymap.storage.versions import write_table

DEFAULT_SEPARATOR = ";"

# Field values that are parsed as null.
NULL_TOKENS = ("", "null", "NULL")

# File-level and line-level rejection reasons.
EMPTY = "empty"
UNDECODABLE = "undecodable"
MISSING_COLUMNS = "missing_columns"
BAD_SHAPE, BAD_COUNT = "bad_shape", "bad_count"

FILE_COLUMNS = ["file_id", "file_name", "sent_at"]

_ACCEPTED = "accepted"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


class RejectedInputError(ValueError):
    """Raised when input is rejected in strict mode."""


@dataclass(frozen=True)
class CsvLayout:
    """The columns to read, typed as ``string`` or ``bigint``.

    The electoral authority's files have uppercase headers and use ``NULL_TOKENS`` for missing values.
    In ``published`` files, headers match the column names exactly and only unquoted empty fields are null.
    """

    columns: schemas.ColumnTypes
    optional: tuple[str, ...] = ()
    published: bool = False

    def heading(self, name: str) -> str:
        return name if self.published else name.upper()

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def counts(self) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type == "bigint"
        ]


TALLY_LAYOUT = CsvLayout(
    {
        name: data_type
        for name, data_type in schemas.TABLE_SCHEMAS["votes"].items()
        if name not in ("line_no", "sg_uf", "counted_at")
    },
    optional=("nr_zona", "nr_secao"),
)
REGISTRY_LAYOUT = CsvLayout(
    schemas.text_columns(*schemas.REGISTRY_KEY, *schemas.REGISTRY_FIELDS)
)


@dataclass(frozen=True)
class CsvScan:
    """Parse result with one row per data line and one per rejected file. ``reason`` is null for accepted lines."""

    rows: DataFrame
    layout: CsvLayout

    def accepted(self, *file_columns: str) -> DataFrame:
        """Return the accepted typed rows, keyed by ``file_id`` and ``line_no``. The header is line 1."""
        accepted = self.rows.where(F.isnull("reason"))
        return accepted.select(
            "file_id", "line_no", *self.layout.columns, *file_columns
        )

    def rejected(self) -> DataFrame:
        """Return the rows to quarantine. File-level rejections have a null ``line_no`` and ``text``."""
        rejected = self.rows.where(F.isnotnull("reason"))
        return rejected.select("file_id", "file_name", "line_no", "reason", "text")

    def keeping(self, condition: Column) -> "CsvScan":
        """Filter the accepted rows by ``condition``, keeping all rejected rows."""
        return CsvScan(self.rows.where(condition | F.isnotnull("reason")), self.layout)

    def stored(self, path: str | None = None) -> "CsvScan":
        """Materialize the scan, partitioned by ``verdict``: either ``accepted`` or the rejection reason."""
        with_verdict = self.rows.withColumn(
            "verdict", F.coalesce("reason", F.lit(_ACCEPTED))
        ).drop("reason")
        materialized = write_table(
            with_verdict,
            path or scratch_folder(self.rows.sparkSession, "scan"),
            "verdict",
        )
        reason = F.when(F.col("verdict") != _ACCEPTED, F.col("verdict"))
        return CsvScan(
            materialized.withColumn("reason", reason).select(*self.rows.columns),
            self.layout,
        )

    def quarantine(self, path: str, strict: bool = False) -> None:
        """Write the ``rejected`` rows. If ``strict``, then raise on any rejection other than an empty file."""
        rejected = write_table(self.rejected(), path)
        if strict and (
            error := rejected.where(F.col("reason") != EMPTY)
            .orderBy("file_id", "line_no")
            .first()
        ):
            location = f"line {error.line_no} of " if error.line_no else ""
            raise RejectedInputError(
                f"{error.reason} in {location}{error.file_name}; see {path}"
            )


def scan_deliveries(
    deliveries: DataFrame,
    layout: CsvLayout,
    separator: str = DEFAULT_SEPARATOR,
    only: DataFrame | None = None,
) -> CsvScan:
    """Parse a table with one file per row, decoding as Latin-1 where ``encoding`` specifies it and UTF-8 otherwise.

    UTF-8 files may start with a byte-order mark. If given, ``only`` restricts parsing to its ``file_id`` values.
    """
    selected = deliveries
    if only is not None:
        selected = deliveries.join(
            broadcast_if_small(only.select("file_id")), "file_id", "semi"
        )
    content = F.col("content")
    as_utf8 = F.try_validate_utf8(content.cast("string"))
    text = F.when(
        F.col("encoding") == "latin1", F.decode(content, "ISO-8859-1")
    ).otherwise(as_utf8)
    files = ensure_parallelism(selected, deliveries).select(
        *FILE_COLUMNS,
        (F.length(content) == 0).alias("is_empty"),
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n").alias("lines"),
    )
    header = F.regexp_replace(F.get("lines", 0), rf"\A{_BYTE_ORDER_MARK}", "")
    files = files.withColumns({"header": header, "decodes": F.isnotnull("lines")})
    lines = _read_headers(files, layout, separator).select(
        *FILE_COLUMNS,
        "reason",
        "shape",
        F.posexplode_outer(F.when(F.isnull("reason"), F.col("lines"))).alias(
            "index", "text"
        ),
    )
    record_no = F.col("index").cast("bigint")
    numbered = lines.withColumns({"line_no": record_no + 1, "record_no": record_no})
    # File sizes are too skewed to balance the parsing work, so repartition again at the line level.
    return _parse_lines(
        ensure_parallelism(_filter_lines_to_parse(numbered), deliveries),
        layout,
        separator,
    )


def scan_paths(
    spark: SparkSession,
    paths: str | list[str],
    layout: CsvLayout,
    separator: str = DEFAULT_SEPARATOR,
    encoding: str | None = None,
    translate_newlines: bool = False,
) -> CsvScan:
    """Parse files of any size and encoding from storage, assigning ``file_id`` in path order."""
    return scan_files(
        open_files(spark, paths), layout, separator, encoding, translate_newlines
    )


def scan_files(
    source: FileSet,
    layout: CsvLayout,
    separator: str = DEFAULT_SEPARATOR,
    encoding: str | None = None,
    translate_newlines: bool = False,
) -> CsvScan:
    """Parse a file set, splitting large files across tasks. Each task parses the records it reads.

    Lines end in LF or CRLF. With ``translate_newlines``, a bare CR also ends a line, and all three are normalized
    to LF inside fields.
    """
    _check_separator(separator)
    record_index = find_records(source, separator, encoding, translate_newlines)
    files = _read_headers(record_index.headers(), layout, separator).withColumn(
        "sent_at", F.lit(None).cast("timestamp")
    )
    files = stage_table(
        files.select(*FILE_COLUMNS, "path", "reason", "shape"), "csv-files"
    )
    records = record_index.records(files.where(F.isnull("reason"))).withColumn(
        "reason", F.when(F.col("broken"), BAD_SHAPE)
    )
    lines = records.unionByName(
        files.where(F.isnotnull("reason")), allowMissingColumns=True
    )
    return _parse_lines(_filter_lines_to_parse(lines), layout, separator)


def _read_headers(files: DataFrame, layout: CsvLayout, separator: str) -> DataFrame:
    """Add each file's ``shape`` (column count and positions) and its rejection ``reason``, if any."""
    header_names = _split_fields(F.col("header"), separator)
    positions = (
        F.array_position("names", layout.heading(name)).cast("int").alias(name)
        for name in layout.columns
    )
    required = F.lit([layout.heading(name) for name in layout.required])
    reason = (
        F.when(F.col("is_empty"), EMPTY)
        .when(~F.col("decodes"), UNDECODABLE)
        .when(
            F.isnull("names") | (F.size(F.array_except(required, "names")) > 0),
            MISSING_COLUMNS,
        )
    )
    return files.withColumn("names", _with_pushdown_barrier(header_names)).withColumns(
        {
            "shape": F.struct(F.size("names").alias("width"), *positions),
            "reason": reason,
        }
    )


def _filter_lines_to_parse(lines: DataFrame) -> DataFrame:
    """Keep the non-empty data lines and the rows that represent rejected input."""
    return lines.where(
        ((F.col("line_no") > 1) & (F.col("text") != "")) | F.isnotnull("reason")
    )


def _parse_lines(lines: DataFrame, layout: CsvLayout, separator: str) -> CsvScan:
    fields = {
        name: F.get("fields", F.col(f"shape.{name}") - 1) for name in layout.columns
    }
    values = {name: _parse_field(F.col(name), layout) for name in layout.columns}
    counts = {name: _parse_count(F.col(name)) for name in layout.counts}
    reason = F.coalesce(
        "reason",
        F.when(F.size("fields") != F.col("shape.width"), BAD_SHAPE),
        *(
            F.when(F.isnotnull(name) & count.isNull(), BAD_COUNT)
            for name, count in counts.items()
        ),
    )
    records = (
        lines.withColumn(
            "fields",
            _with_pushdown_barrier(
                _split_fields(F.col("text"), separator, keep_quotes=layout.published)
            ),
        )
        .withColumns(fields)
        .withColumns(values)
        .withColumns({"reason": reason, **counts})
        .withColumn("text", F.when(F.isnotnull("reason"), F.col("text")))
    )
    parsed = _with_pushdown_barrier(F.struct(*layout.columns, "reason", "text"))
    return CsvScan(
        records.withColumn("parsed", parsed).select(
            *FILE_COLUMNS, "line_no", "record_no", "parsed.*"
        ),
        layout,
    )


def _parse_field(field: Column, layout: CsvLayout) -> Column:
    if layout.published:
        text = F.when(field != "", F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1"))
    else:
        text = F.when(~field.isin(*NULL_TOKENS), field)
    return F.replace(text, F.lit('""'), F.lit('"'))


def _with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters reference it instead of recomputing it.

    Otherwise, predicate pushdown inlines the entire parsing expression into each filter, which also
    makes the generated method too large for the JVM to compile.
    """
    return F.explode(F.array(value))


def _check_separator(separator: str) -> None:
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(
            f"the separator must be one character other than a quote: {separator!r}"
        )


def _split_fields(line: Column, separator: str, keep_quotes: bool = False) -> Column:
    """Split on unquoted separators, stripping enclosing quotes unless ``keep_quotes``. Escaped quotes stay doubled."""
    _check_separator(separator)
    sep_pattern = re.escape(separator)
    quoted = r'(?<=")[^"]*+(?:""[^"]*+)*+'
    unquoted = rf'(?<!")(?:[^"{sep_pattern}]++|"[^"]*+")*+'
    field_pattern = (
        rf"\G({unquoted}){sep_pattern}"
        if keep_quotes
        else rf'\G"?({quoted}|{unquoted})"?{sep_pattern}'
    )
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern)
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(
        F.split(line, sep_pattern)
    )


def _parse_count(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as ``bigint``, returning null on invalid input or overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
