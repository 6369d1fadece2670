"""Filters on tally lines. The predicates use stored columns, so they are pushed down to the Parquet scan."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions.ballots import is_valid, place_key
from tallymap.schemas import PLACE_TEXT_COLUMNS, SPELLING_KEY


def all_not_null(*columns: str) -> Column:
    """True if none of the columns is null. Unlike ``dropna`` it is pushed down to the scan."""
    return reduce(and_, (F.isnotnull(name) for name in columns))


def filter_by_municipality(
    df: DataFrame, code: str, column: str = "cd_municipio"
) -> DataFrame:
    return df.where(F.col(column) == code)


def filter_by_offices(lines: DataFrame, offices: Sequence[str] | None) -> DataFrame:
    """Keep lines for the given offices, or all lines if ``offices`` is empty or None."""
    if isinstance(offices, str):
        raise TypeError("offices must be a list of names, not one name")
    return lines.where(F.col("ds_cargo").isin(*offices)) if offices else lines


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep candidate and party-list lines, regardless of vote count."""
    return lines.where(is_valid())


def filter_lines_with_votes(lines: DataFrame, *offices: str) -> DataFrame:
    """Keep valid lines with a positive vote count and a non-null municipality, optionally filtered by office."""
    has_votes_and_municipality = (F.col("qt_votos") > 0) & all_not_null("cd_municipio")
    return filter_by_offices(filter_valid_lines(lines), offices).where(
        has_votes_and_municipality
    )


def filter_known_places(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null municipality, place name and address, and add ``place_key``."""
    return lines.where(all_not_null("cd_municipio", *PLACE_TEXT_COLUMNS)).select(
        "*", place_key()
    )


def rename_place_columns(lines: DataFrame) -> DataFrame:
    """Rename place columns to the register's ``name`` and ``address``; drop rows with nulls in ``SPELLING_KEY``."""
    return lines.withColumnsRenamed(
        dict(zip(PLACE_TEXT_COLUMNS, ("name", "address")))
    ).where(all_not_null(*SPELLING_KEY))


def spellings(lines: DataFrame) -> DataFrame:
    """Return the distinct combinations of municipality, raw place name and raw address."""
    return rename_place_columns(lines).select(*SPELLING_KEY).distinct()
