import math
import re
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymap.functions import addresses, ballots, geo
from tests.support import assert_rows, collect_rows


def evaluate(spark, expression, **columns):
    input_df = spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in columns.items())
    )
    return input_df.select(expression).first()[0]


@pytest.mark.parametrize(
    ("number", "votes", "total", "precision", "share"),
    [
        ("10", 1, 3007, 2, 0.03),
        ("10", 2, 8000, 2, 0.02),
        ("10", 23, 4000, 2, 0.57),
        ("10", 1, 8, 0, 12.0),
        ("10", 1, 3, 4, 33.3333),
        ("95", 7, None, 2, 0.0),
        ("96", 7, 10, 2, 0.0),
        (None, 5, 10, 2, 50.0),
        ("10", 0, 0, 2, None),
        ("10", 3, None, 2, None),
    ],
)
def test_published_share(spark, number, votes, total, precision, share):
    expression = ballots.published_share("votes", "total", precision)
    assert (
        evaluate(spark, expression, nr_votavel=number, votes=votes, total=total)
        == share
    )


@pytest.mark.parametrize(
    ("typed", "published", "looked_up"),
    [
        ("RUA  A,  , 10,,  FUNDOS", "RUA A,  10,,  FUNDOS", "RUA A, 10, FUNDOS"),
        ("RUA A  10", "RUA A  10", "RUA A 10"),
        (", RUA C ,", ", RUA C ,", " RUA C "),
        ("A,,,B", "A, ,B", "A, ,B"),
        ("\tA\N{NO-BREAK SPACE}$1\n", "A\N{NO-BREAK SPACE}$1", "A $1"),
        (None, None, ""),
    ],
)
def test_published_address_replaces_first_match_and_lookup_text_replaces_all(
    spark, typed, published, looked_up
):
    expression = F.array(
        addresses.format_published_address("text", "suffix"),
        addresses.lookup_text("text"),
    )
    assert evaluate(spark, expression, text=typed, suffix=None) == [
        published,
        looked_up,
    ]


def test_address_normalizers_match_python_reference_on_all_short_strings(spark):
    def normalize(text: str, max_replacements: int) -> str:
        for pattern, replacement in addresses.CLEANUP_RULES:
            text = re.sub(pattern, replacement, text, count=max_replacements)
        return text.strip()

    alphabet = "a, \n\N{NO-BREAK SPACE}"
    texts = [
        "".join(characters)
        for length in range(7)
        for characters in product(alphabet, repeat=length)
    ]
    normalized_df = spark.createDataFrame(pa.table({"text": texts})).select(
        "text",
        addresses.format_published_address("text", F.lit("")),
        addresses.lookup_text("text"),
    )
    assert_rows(
        collect_rows(normalized_df),
        [(text, normalize(text, 1), normalize(text, 0).strip(",")) for text in texts],
    )


@pytest.mark.parametrize(
    ("text", "folded"), [("É. m-1 ²", "ÉM1"), ("straße", "STRASSE"), ("--", None)]
)
def test_folding_keeps_letters_and_digits(spark, text, folded):
    assert evaluate(spark, addresses.folded("text"), text=text) == folded


@pytest.mark.parametrize("lat", ["-22.5", " -2.25E+1 ", "-225e-1", "-.225e2"])
def test_parse_point_accepts_valid_number_formats(spark, lat):
    point = geo.parse_point(F.col("lat"), F.col("lon"))
    assert tuple(evaluate(spark, point, lat=lat, lon="+400.")) == (-22.5, 400.0)


@pytest.mark.parametrize(
    "lon", ["", "n/a", "-43,5", "NaN", "Infinity", "1e999", "1d", "0x1p3", "."]
)
def test_parse_point_returns_null_when_one_coordinate_is_invalid(spark, lon):
    assert (
        evaluate(spark, geo.parse_point(F.col("lat"), F.col("lon")), lat="1", lon=lon)
        is None
    )


@pytest.mark.parametrize(
    ("lat", "pending"),
    [(None, True), (0.0, True), (-0.0, True), (math.nan, True), (1e-9, False)],
)
def test_needs_geocoding(spark, lat, pending):
    assert evaluate(spark, geo.needs_geocoding(), lat=lat, lon=-43.0) is pending


def test_great_circle_crosses_the_date_line(spark):
    distance = geo.great_circle_m(*map(F.lit, (0.0, 179.5, 0.0, -179.5)))
    assert evaluate(spark, distance) == pytest.approx(
        math.radians(1) * geo.EARTH_RADIUS_M
    )
