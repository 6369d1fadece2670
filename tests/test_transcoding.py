"""Tests for transcoding files to UTF-8. The corrupt files used here are synthetic."""

import random
import zlib
from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest

from tallymap import cli
from tallymap.plans import transcode_files

ALPHABETS = {
    "UTF_16": "aã上\u0a0a\u0d0d🙂\ufeff",
    "utf-16-le": "aã🙂\ufeff",
    "utf-32": "aã上🙂",
    "utf-8-sig": "aã🙂\ufeff",
    "utf-7": "aã上+-",
    "gb18030": "a1ã上丂🙂",
    "Shift_JIS": "a表ソ上",
    "euc_kr": "a한글",
    "iso2022_jp": "a表。上",
    "iso2022_kr": "a한글",
    "cp1252": "aã€",
    "cp500": "aã",
}


def local(uri: str) -> Path:
    return Path(unquote(urlsplit(uri).path))


def test_transcoded_files_match_python_decoding(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2501"})
    rng, inputs = random.Random(1), {}
    for encoding, alphabet in ALPHABETS.items():
        text = "".join(rng.choices(f"{alphabet}\r\n;", k=2600))
        inputs[tmp_path / f"in {encoding}.csv"] = encoding, text.encode(encoding)
    inputs[tmp_path / "big-endian.csv"] = "utf-16", ("\ufeff" + "é\r\n" * 1200).encode(
        "utf-16-be"
    )
    inputs[tmp_path / "empty.csv"] = "utf-16", b""
    inputs[tmp_path / "own.csv"] = "UTF8_lossy", "\ufeffé\r\n".encode() * 900
    for path, (_, content) in inputs.items():
        path.write_bytes(content)

    report = transcode_files.run(
        spark,
        {str(path): codec for path, (codec, _) in inputs.items()},
        f"{tmp_path}/out",
    )
    assert report.count() == len(inputs)
    for row in report.collect():
        source = local(row.file_name)
        result = local(row.result).read_bytes()
        assert source.read_bytes() == inputs[source][1] and row.source_bytes == len(
            inputs[source][1]
        )
        assert (row.result == row.file_name) == (row.encoding == "utf-8")
        assert row.encoding == "utf-8" or result.decode() == source.read_text(
            row.encoding
        )
        expected_stats = (
            len(result),
            len(result.decode()),
            result.count(b"\n"),
            zlib.crc32(result),
        )
        assert (
            row.utf8_bytes,
            row.characters,
            row.lines,
            row.checksum,
        ) == expected_stats


def test_invalid_encoding_or_byte_fails_with_file_name_and_leaves_no_output(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    valid_file = tmp_path / "good.csv"
    corrupt_file = tmp_path / "bad.csv"
    output_dir = tmp_path / "out"
    valid_file.write_text("É\r\n", "latin1")
    corrupt_file.write_bytes("上;".encode("gb18030") * 1000 + b"\xff;;;;")
    with pytest.raises(ValueError, match="bad.csv: 'utf-9' is not"):
        transcode_files.run(
            spark,
            {str(valid_file): "latin1", str(corrupt_file): "utf-9"},
            str(output_dir),
        )
    arguments = [
        "transcode",
        "--output",
        str(output_dir),
        "--from",
        "LATIN_1",
        str(valid_file),
    ]
    with pytest.raises(
        transcode_files.UndecodableFileError, match="bad.csv: .* at byte 3000"
    ):
        cli.main([*arguments, "--from", "gb18030", str(corrupt_file)])
    assert not output_dir.exists()
    cli.main(arguments)
    assert local(capsys.readouterr().out.strip()).read_bytes() == "É\n".encode()
