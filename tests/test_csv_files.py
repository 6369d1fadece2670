"""Tests for the CSV readers. All malformed files are synthetic."""

import cProfile
import csv
import gzip
import io
import random
import re
from dataclasses import replace
from itertools import product

import pyarrow.parquet as pq
import pytest

from tallymap import cli
from tallymap.sources.csv_files import (
    REGISTRY_LAYOUT,
    TALLY_LAYOUT,
    CsvLayout,
    RejectedInputError,
    scan_deliveries,
    scan_paths,
)
from tallymap.sources.tables import read_table, table_path
from tallymap.storage.versions import read_published
from tests.support import assert_rows, collect_rows, table

LAYOUT = CsvLayout(
    {"code": "string", "count": "bigint", "zone": "string"}, optional=("zone",)
)


@pytest.fixture(params=["deliveries", "paths"])
def scan(request, spark, tmp_path):
    """Return a function that parses file contents, parametrized over both readers."""

    def parse(*contents: bytes, encoding: str | None = None, separator: str = ";"):
        if request.param == "deliveries":
            rows = [{"content": content, "encoding": encoding} for content in contents]
            return scan_deliveries(table(spark, "vote_files", rows), LAYOUT, separator)
        for i, content in enumerate(contents):
            (tmp_path / f"file {i}.csv").write_bytes(content)
        return scan_paths(spark, str(tmp_path), LAYOUT, separator, encoding)

    return parse


def test_fields_are_matched_by_header_and_unquoted_without_trimming(scan):
    first = 'EXTRA;"COUNT";CODE\r\nx;+7;"a""b;c"\r\n\r\n;"NULL"; SÃO \r\n"";-0;007\r\n'
    second = 'CODE;ZONE;COUNT\nnull;"";1\n"""";Null;9223372036854775807'
    parsed = scan(first.encode("latin1"), second.encode("latin1"), encoding="latin1")
    assert_rows(
        collect_rows(parsed.accepted()),
        [
            (1, 2, 'a"b;c', 7, None),
            (1, 4, " SÃO ", None, None),
            (1, 5, "007", 0, None),
            (2, 2, None, 1, None),
            (2, 3, '"', 2**63 - 1, "Null"),
        ],
    )


def test_quarantines_invalid_files_and_lines_and_keeps_valid_rows(scan):
    parsed = scan(
        b"CODE;COUNT\na;1\nb\nc;oops;\nd; 1\ne;9223372036854775808\n",
        b"",
        "CODE;COUNT\nok;1\nSÃO;1\n".encode("latin1"),
        b"CODE;ZONE\na;1\n",
        b"\nCODE;COUNT\na;1\n",
        b"CODE;COUNT\n",
    )
    assert collect_rows(parsed.accepted()) == [(1, 2, "a", 1, None)]
    assert_rows(
        collect_rows(parsed.rejected().drop("file_name")),
        [
            (1, 3, "bad_shape", "b"),
            (1, 4, "bad_shape", "c;oops;"),
            (1, 5, "bad_count", "d; 1"),
            (1, 6, "bad_count", "e;9223372036854775808"),
            (2, None, "empty", None),
            (3, None, "undecodable", None),
            (4, None, "missing_columns", None),
            (5, None, "missing_columns", None),
        ],
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_quote_and_separator_combinations_round_trip(scan, quoting):
    values = [
        "".join(characters)
        for size in range(4)
        for characters in product('a;" ', repeat=size)
    ]
    rows = [
        (code, count, zone)
        for count, (code, zone) in enumerate(product(values, repeat=2))
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=";", quoting=quoting)
    writer.writerows(
        [
            ("CODE", "ZONE", "COUNT"),
            *((code, zone, count) for code, count, zone in rows),
        ]
    )
    assert_rows(
        collect_rows(scan(buffer.getvalue().encode()).accepted(), *LAYOUT.columns),
        [(code or None, count, zone or None) for code, count, zone in rows],
    )


@pytest.mark.parametrize("separator", ["|", "\t"])
def test_supports_custom_separators(scan, separator):
    content = 'CODE;COUNT\n"a;b";1\nc;2\n'.replace(";", separator).encode()
    accepted_df = scan(content, separator=separator).accepted()
    assert_rows(
        collect_rows(accepted_df, "code", "count"), [(f"a{separator}b", 1), ("c", 2)]
    )


def test_large_file_preserves_line_numbers_across_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    path = tmp_path / "state.csv"
    path.write_text(
        "CODE;COUNT\n" + "".join(f"CODE;{n}\n" for n in range(2, 2001)), "utf-8-sig"
    )
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 5
    accepted_df = scan_paths(spark, str(path), LAYOUT).accepted()
    assert_rows(
        collect_rows(accepted_df, "line_no", "count"), [(n, n) for n in range(2, 2001)]
    )


def test_scan_tolerates_parallelism_changes_and_preserves_session_config(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.openCostInBytes": "100"})
    (tmp_path / "state.csv").write_text(
        "CODE;COUNT\n" + "".join(f"a;{n}\n" for n in range(2, 2001))
    )
    original_conf = spark.conf.getAll
    accepted_df = scan_paths(spark, str(tmp_path), LAYOUT).accepted()
    assert spark.conf.getAll == original_conf
    configure(
        {
            "spark.sql.leafNodeDefaultParallelism": str(
                spark.sparkContext.defaultParallelism + 3
            )
        }
    )
    assert_rows(
        collect_rows(accepted_df, "line_no", "count"), [(n, n) for n in range(2, 2001)]
    )


def test_strips_only_first_byte_order_mark(scan):
    parsed = scan(
        "\ufeffCODE;COUNT\na;1".encode(), "\ufeff\ufeffCODE;COUNT\na;1".encode()
    )
    assert collect_rows(parsed.rows, "file_id", "code", "reason") == [
        (1, "a", None),
        (2, None, "missing_columns"),
    ]


def test_multiline_fields_are_preserved_across_split_boundaries(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    rng = random.Random(2)
    values = [
        "".join(rng.choices(["a", ";", '"', "\n", "\r\n"], k=rng.randrange(1, 7)))
        for _ in range(1000)
    ]
    values[500] = "a field that spans several splits\n" * 80
    records = [
        (code, zone, count)
        for count, (code, zone) in enumerate(zip(values[::2], values[1::2]), start=1)
    ]
    for name, rows in (("broken.csv", records), ("plain.csv", [("a", "b", 1)])):
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file, delimiter=";").writerows(
                [("CODE", "ZONE", "COUNT"), *rows]
            )
    parsed_df = scan_paths(spark, str(tmp_path), LAYOUT).rows
    expected = [(1, *record, record[2], None) for record in records] + [
        (2, "a", "b", 1, 1, None)
    ]
    assert_rows(
        collect_rows(
            parsed_df, "file_id", "code", "zone", "count", "record_no", "reason"
        ),
        expected,
    )


def test_quarantines_record_with_unclosed_quote_and_resumes_parsing(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'CODE;COUNT\na;1;"cut\nb;2\n"c";3\n"d\nd";x\n5" pipe;5\ne;6\n"end\n'
    )
    parsed = scan_paths(spark, str(tmp_path), LAYOUT).stored()
    assert collect_rows(parsed.accepted(), "line_no", "code") == [(4, "c"), (8, "e")]
    assert collect_rows(parsed.rejected(), "line_no", "reason", "text") == [
        (2, "bad_shape", 'a;1;"cut\nb;2'),
        (5, "bad_count", '"d\nd";x'),
        (7, "bad_shape", '5" pipe;5'),
        (9, "bad_shape", '"end'),
    ]


def edge_case_records(
    layout: CsvLayout, count: int, alphabet: str = "aã"
) -> list[list[str]]:
    rng = random.Random(3)

    def generate_field(name: str) -> str:
        tokens = (
            "123"
            if name in layout.counts
            else [*alphabet, ";", '"', "\n", "\r\n", "\r", " "]
        )
        return "".join(rng.choices(tokens, k=rng.randrange(6)))

    return [[generate_field(name) for name in layout.columns] for _ in range(count)]


def as_csv(layout: CsvLayout, records: list[list[str]]) -> str:
    buffer = io.StringIO()
    header = ["A\nNOTE", *map(str.upper, layout.columns)]
    csv.writer(buffer, delimiter=";").writerows(
        [header, *(["", *record] for record in records)]
    )
    return buffer.getvalue()


def parse_with_python_csv(layout: CsvLayout, text: str) -> list[tuple]:
    """Return the starting line number, record number and values of each record, as parsed by ``csv.reader``."""
    reader = csv.reader(re.findall(r"[^\n]*\n", text), delimiter=";")
    records = []
    next(reader)
    line_no = reader.line_num + 1
    for record_no, (_, *fields) in enumerate(reader, start=1):
        values = (
            int(v) if v and name in layout.counts else v or None
            for name, v in zip(layout.columns, fields)
        )
        records.append((line_no, record_no, *values))
        line_no = reader.line_num + 1
    return records


@pytest.mark.parametrize(
    "layout", [TALLY_LAYOUT, REGISTRY_LAYOUT], ids=["tallies", "registry"]
)
def test_scan_paths_matches_python_csv_module(
    spark, tmp_path, storage, configure, layout
):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    text = as_csv(layout, edge_case_records(layout, 300))
    (tmp_path / "a b+%é.csv").write_bytes(text.encode("utf-8-sig"))
    parsed_df = scan_paths(spark, storage, layout).rows
    assert_rows(
        collect_rows(parsed_df, "line_no", "record_no", *layout.columns),
        parse_with_python_csv(layout, text),
    )


def test_valid_and_malformed_records_have_no_line_limit(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "50000"})
    long_field = "x\n" * 100_001
    (tmp_path / "a.csv").write_text(
        f'CODE;COUNT\n"{long_field}";1\n"{long_field}"b";2\n'
    )
    assert collect_rows(
        scan_paths(spark, str(tmp_path), LAYOUT).rows,
        "record_no",
        "line_no",
        "code",
        "reason",
        "text",
    ) == [
        (1, 2, long_field, None, None),
        (2, 100_004, None, "bad_shape", f'"{long_field[:-1]}'),
        (3, 200_005, "b", None, None),
    ]


@pytest.mark.parametrize(
    ("encoding", "alphabet"),
    [
        ("UTF_16", "ã上\u0a0a🙂"),
        ("shift_jis", "表ソ上"),
        ("iso2022_jp", "表。上"),
        ("cp500", "aã"),
    ],
)
def test_decodes_non_utf8_file_spanning_multiple_blocks(
    spark, tmp_path, configure, encoding, alphabet
):
    configure({"spark.sql.files.maxPartitionBytes": "2001"})
    text = as_csv(LAYOUT, edge_case_records(LAYOUT, 400, alphabet))
    (tmp_path / "a.csv").write_bytes(text.encode(encoding))
    parsed_df = scan_paths(spark, str(tmp_path), LAYOUT, encoding=encoding).rows
    assert_rows(
        collect_rows(parsed_df, "line_no", "record_no", *LAYOUT.columns),
        parse_with_python_csv(LAYOUT, text),
    )


def test_rejects_truncated_or_empty_utf16_file_without_affecting_others(
    spark, tmp_path
):
    content = "CODE;COUNT\né;1\n".encode("utf-16")
    for name, data in (("a", content), ("b", content[:-1]), ("c", b"")):
        (tmp_path / f"{name}.csv").write_bytes(data)
    rows = collect_rows(
        scan_paths(spark, str(tmp_path), LAYOUT, encoding="utf-16").rows,
        "file_id",
        "code",
        "reason",
    )
    assert rows == [(1, "é", None), (2, None, "undecodable"), (3, None, "empty")]


def test_decompresses_gzip_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'CODE;COUNT\n"a\nb";1'))
    (tmp_path / "b.csv").write_bytes(b"CODE;COUNT\nc;2")
    assert collect_rows(
        scan_paths(spark, str(tmp_path), LAYOUT).rows, "code", "count"
    ) == [("a\nb", 1), ("c", 2)]


def test_published_layout_distinguishes_null_from_empty_string(spark, tmp_path):
    (tmp_path / "a.csv").write_text('count,code\n1,\n2,""\n3,null\n4,"a,""b"""\n')
    parsed_df = scan_paths(
        spark, str(tmp_path), replace(LAYOUT, published=True), ","
    ).rows
    assert collect_rows(parsed_df, "count", "code") == [
        (1, None),
        (2, ""),
        (3, "null"),
        (4, 'a,"b"'),
    ]


def test_import_numbers_records_and_fails_on_bad_input_only_in_strict_mode(
    spark, tmp_path, capsys
):
    header = ";".join(TALLY_LAYOUT.columns).upper()
    (tmp_path / "a.csv").write_text(
        f'{header}\n002;;;;;;;5;É;"R,\n1"\ncut\n001;;;;;;;6;;\n', "latin1"
    )
    args = [
        "import",
        str(tmp_path / "a.csv"),
        "--encoding",
        "latin1",
        "--output",
        str(tmp_path / "out"),
    ]
    with pytest.raises(RejectedInputError, match="bad_shape in line 4"):
        cli.main([*args, "--strict"])
    cli.main(args)
    assert capsys.readouterr().out == "imported 2 records\n"
    df = read_published(spark, str(tmp_path / "out"), "lines")
    assert collect_rows(df, "record_no", "qt_votos", "ds_local_votacao_endereco") == [
        (1, 5, "R,\n1"),
        (3, 6, None),
    ]


def test_other_single_byte_encodings_are_decoded_strictly(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("CODE;COUNT\n€ – Ã;1\n".encode("cp1252"))
    (tmp_path / "b.csv").write_bytes(b"CODE;COUNT\n\x81;1\n")
    parsed = scan_paths(spark, str(tmp_path), LAYOUT, encoding="windows-1252")
    assert collect_rows(parsed.rows, "file_id", "code", "reason") == [
        (1, "€ – Ã", None),
        (2, None, "undecodable"),
    ]


@pytest.mark.parametrize(
    "options", [{"encoding": "utf-17"}, {"encoding": "hex"}, {"separator": ";;"}]
)
def test_rejects_unsupported_dialects(spark, tmp_path, options):
    (tmp_path / "a.csv").write_text("CODE;COUNT\n")
    with pytest.raises(ValueError):
        scan_paths(spark, str(tmp_path), LAYOUT, **options)


def test_scan_deliveries_matches_python_csv_module(spark, data_dir):
    expected = []
    for file in pq.read_table(table_path(data_dir, "vote_files")).to_pylist():
        try:
            text = file["content"].decode(
                "latin1" if file["encoding"] == "latin1" else "utf-8-sig"
            )
        except UnicodeDecodeError:
            continue
        header, *lines = csv.reader(re.split("\r?\n", text), delimiter=";")
        if any(name.upper() not in header for name in TALLY_LAYOUT.required):
            continue
        for line_no, fields in enumerate(lines, start=2):
            row = {
                name.lower(): value
                for name, value in zip(header, fields)
                if value not in ("", "null", "NULL")
            }
            count = row.get("qt_votos", "0")
            if (
                len(fields) == len(header)
                and re.fullmatch("[+-]?[0-9]+", count)
                and int(count) < 2**63
            ):
                row |= {"qt_votos": int(count)} if "qt_votos" in row else {}
                expected.append(
                    (file["file_id"], line_no, *map(row.get, TALLY_LAYOUT.columns))
                )
    parsed = scan_deliveries(read_table(spark, data_dir, "vote_files"), TALLY_LAYOUT)
    assert expected
    assert_rows(collect_rows(parsed.accepted()), expected)
