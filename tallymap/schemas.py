"""Schemas and key columns of the input tables.

Codes are always strings: leading zeros are significant and values sort in byte order.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

ColumnTypes = Mapping[str, str]

ZONE = ["cd_municipio", "nr_zona"]
SECTION_KEY = [*ZONE, "nr_secao"]
TALLY_KEY = [*SECTION_KEY, "ds_cargo", "nr_votavel"]
PLACE_KEY = ["cd_municipio", "place_key"]
PLACE_TEXT_COLUMNS = ["nm_local_votacao", "ds_local_votacao_endereco"]
SPELLING_KEY = ["cd_municipio", "name", "address"]
CANDIDATE_KEY = ["cd_municipio", "sq_candidato"]
BBOX_COLUMNS = ["west", "east", "south", "north"]


def text_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_TALLY_FIELDS = {
    **text_columns(
        "sg_uf", *SECTION_KEY, "ds_cargo", "sq_candidato", "nr_votavel", "nm_votavel"
    ),
    "qt_votos": "bigint",
    **text_columns(*PLACE_TEXT_COLUMNS),
}
_TALLY_LINE_SCHEMA = {"line_no": "bigint", **_TALLY_FIELDS, "counted_at": "timestamp"}
_DELIVERY_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "sent_at": "timestamp",
    "encoding": "string",
    "content": "binary",
}

REGISTRY_KEY = ["sg_ue", "sq_candidato"]
REGISTRY_FIELDS = [
    "nm_urna_candidato",
    "nr_candidato",
    "sg_partido",
    "nr_partido",
    "nm_partido",
]

TABLE_SCHEMAS: Mapping[str, ColumnTypes] = {
    "votes": _TALLY_LINE_SCHEMA,
    "runoff_votes": _TALLY_LINE_SCHEMA,
    "vote_corrections": {
        "change_id": "bigint",
        "op": "string",
        "issued_at": "timestamp",
        **_TALLY_FIELDS,
    },
    "candidates": text_columns(*REGISTRY_KEY, *REGISTRY_FIELDS, "ds_cargo"),
    "municipalities": {
        **text_columns("cd_municipio", "nm_municipio", "sg_uf", "address_suffix"),
        **dict.fromkeys(BBOX_COLUMNS, "double"),
        "council_seats": "int",
    },
    "section_rolls": {**text_columns(*SECTION_KEY), "qt_eleitores": "bigint"},
    "places": {
        "location_id": "bigint",
        **text_columns(*SPELLING_KEY),
        "lat": "double",
        "lon": "double",
    },
    "gazetteer": {
        "hit_id": "bigint",
        "address": "string",
        "tier": "int",
        "hit_rank": "int",
        **text_columns("lat", "lon", "kind"),
        "importance": "double",
        "confirmed": "boolean",
    },
    "vote_files": _DELIVERY_SCHEMA,
    "registry_files": _DELIVERY_SCHEMA,
    "place_files": {"file_id": "bigint", **text_columns("cd_municipio", "body")},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def to_ddl(columns: ColumnTypes) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Validate ``columns`` against the schema declared for ``table``, then select them."""
    expected_types = {name: TABLE_SCHEMAS[table][name] for name in columns}
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.select(*expected_types)
