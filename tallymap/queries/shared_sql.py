"""DuckDB expressions and common table expressions (CTEs) shared by the ``*_sql`` modules."""

from collections.abc import Sequence

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
SECTION_KEY = "cd_municipio, nr_zona, nr_secao"
TALLY_KEY = f"{SECTION_KEY}, ds_cargo, nr_votavel"
IS_VALID = "nr_votavel NOT IN ('95', '96')"
IS_CANDIDATE = "sq_candidato NOT IN ('-1', '-3')"
IS_PENDING = "coalesce(lat = 0 OR lon = 0 OR isnan(lat) OR isnan(lon), true)"
IS_MAPPABLE = "abs(lat) <= 85 AND abs(lon) <= 180 AND lat <> 0 AND lon <> 0"


def all_not_null(columns: str) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns.split(", "))


def normalize_text(text: str, flags: str) -> str:
    collapsed_commas = (
        f"regexp_replace({text}, ',{WHITESPACE_PATTERN}*,', ', ', '{flags}')"
    )
    collapsed_spaces = (
        f"regexp_replace({collapsed_commas}, '{WHITESPACE_PATTERN}+', ' ', '{flags}')"
    )
    return f"regexp_replace({collapsed_spaces}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def lookup_text(address: str) -> str:
    return f"trim({normalize_text(f"coalesce({address}, '')", 'g')}, ',')"


def rounded_share(votes: str, total: str) -> str:
    return f"round_even((({votes}::DOUBLE / nullif({total}, 0)) * 100) * 100, 0) / 100"


def clamped(axis: str, value: str | None = None) -> str:
    low, high = {"lat": ("south", "north"), "lon": ("west", "east")}[axis]
    value = value or axis
    return (
        f"CASE WHEN NOT isnan({value}) THEN least(greatest({value}, {low}), {high}) END"
    )


def point_key(prefix: str = "") -> str:
    return f"round_even({prefix}lat * 1e6, 0), round_even({prefix}lon * 1e6, 0)"


def distance(a: str, b: str) -> str:
    return f"""2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians({b}.lat - {a}.lat) / 2), 2) + cos(radians({a}.lat))
        * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""


def jitter_point(seed_columns: str, lat: str, lon: str) -> tuple[str, str]:
    """Return the latitude and longitude expressions for a point with deterministic jitter applied."""
    radius_fraction, angle_fraction = (
        f"(('0x' || md5(concat_ws(':', 42, {seed_columns}, '{salt}'))[:8])::BIGINT / pow(2, 32))"
        for salt in ("distance", "angle")
    )
    offset_degrees = f"{radius_fraction} * 30 / 111000"
    bearing = f"{angle_fraction} * (2 * pi())"
    return (
        clamped("lat", f"{lat} + {offset_degrees} * cos({bearing})"),
        clamped(
            "lon", f"{lon} + {offset_degrees} * sin({bearing}) / cos(radians({lat}))"
        ),
    )


def separated_places_cte(places: str, partition_by: str, order: str) -> str:
    """Build the ``separated`` CTE: places with raw, base (clamped) and final coordinates, jittering duplicates."""
    lat, lon = jitter_point(f"{partition_by}, {order}", "base_lat", "base_lon")
    return f"""
based AS (
    SELECT * RENAME (lat AS raw_lat, lon AS raw_lon),
           {clamped("lat")} AS base_lat, {clamped("lon")} AS base_lon
    FROM {places} LEFT JOIN municipalities USING (cd_municipio)),
flagged AS (
    SELECT *, {all_not_null("base_lat, base_lon")} AND row_number() OVER (
        PARTITION BY {partition_by}, {point_key("base_")} ORDER BY {order}) > 1 AS moved
    FROM based),
separated AS (
    SELECT *, if(moved, {lat}, base_lat) AS lat, if(moved, {lon}, base_lon) AS lon FROM flagged)"""


def looked_up(places: str, needs_geocoding: str = IS_PENDING) -> str:
    """Build the ``looked_up`` CTE: places geocoded by ``lookup_text``, with a status and updated coordinates."""
    return f"""
looked_up AS (
    SELECT p.* EXCLUDE (lat, lon),
           CASE WHEN NOT target THEN 'kept' WHEN a.lat IS NOT NULL THEN 'first'
                WHEN b.lat IS NOT NULL THEN 'retry' ELSE 'missed' END AS status,
           if(target, coalesce(a.lat, b.lat), p.lat) AS lat,
           if(target, coalesce(a.lon, b.lon), p.lon) AS lon
    FROM (SELECT *, {needs_geocoding} AS target FROM {places}) p
    LEFT JOIN best_hits a ON a.lookup_text = p.lookup_text AND a.tier = 1
    LEFT JOIN best_hits b ON b.lookup_text = p.lookup_text AND b.tier = 2)"""


def parsed(table: str, required: Sequence[str], optional: Sequence[str] = ()) -> str:
    """Build the CSV parsing CTEs: ``<table>_status`` (one row per file) and ``<table>_lines`` (string fields)."""

    def split_fields(line: str) -> str:
        return f"""list_transform(
            regexp_extract_all({line} || ';', '((?:[^;"]|"[^"]*")*);', 1),
            lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""

    select_list = ", ".join(
        f"nullif(nullif(nullif(fields[list_position(header, '{name.upper()}')], ''), 'null'),"
        f" 'NULL') AS {name}"
        for name in (*required, *optional)
    )
    return rf"""
{table}_status AS MATERIALIZED (
    SELECT *, {split_fields("lines[1]")} AS header,
           CASE WHEN octet_length(content) = 0 THEN 'empty' WHEN lines IS NULL THEN 'undecodable'
                WHEN NOT list_has_all({split_fields("lines[1]")}, {[name.upper() for name in required]})
                THEN 'missing_columns' ELSE 'ok' END AS status
    FROM (SELECT *, string_split_regex(CASE WHEN encoding = 'latin1'
              THEN array_to_string(list_transform(regexp_extract_all(hex(content), '..'),
                                                  lambda byte: chr(('0x' || byte)::INT)), '')
              ELSE regexp_replace(try(decode(content)), '^' || chr(65279), '') END, '\r?\n') AS lines
          FROM {table})),
{table}_lines AS MATERIALIZED (
    SELECT file_id, sent_at, line_no, len(fields) = len(header) AS well_shaped, {select_list}
    FROM (SELECT *, {split_fields("line")} AS fields
          FROM (SELECT file_id, sent_at, header, unnest(lines) AS line,
                       generate_subscripts(lines, 1) AS line_no
                FROM {table}_status WHERE status = 'ok')
          WHERE line_no > 1 AND line <> ''))"""


def results(lines: str, registry: str, order: str) -> str:
    """Build the ``tallies``, ``totals``, ``directory``, ``results`` and ``summary`` CTEs from tally lines."""
    return f"""
{registry_label_ctes(registry)},
keyed AS (SELECT *, {PLACE_KEY} AS place_key FROM {lines} WHERE cd_municipio IS NOT NULL),
totals AS (
    SELECT cd_municipio, place_key, coalesce(sum(qt_votos), 0)::BIGINT AS total_votes_location
    FROM keyed WHERE {IS_VALID} AND place_key IS NOT NULL GROUP BY ALL),
tallies AS (
    SELECT *, if(nr_votavel IN ('95', '96'), 0, {rounded_share("votes", "total_votes_location")})
              AS proportion
    FROM (SELECT *, coalesce(sum(qt_votos) OVER result, 0)::BIGINT AS votes FROM keyed
          WINDOW result AS (PARTITION BY cd_municipio, sq_candidato, place_key)
          QUALIFY row_number() OVER (result ORDER BY {order}) = 1)
    LEFT JOIN totals USING (cd_municipio, place_key)),
directory AS (
    SELECT cd_municipio, row_number() OVER (
               PARTITION BY cd_municipio ORDER BY place_key, address, name) AS location_id,
           place_key, address, name
    FROM (SELECT DISTINCT cd_municipio, place_key, {PUBLISHED_ADDRESS} AS address,
                 nm_local_votacao AS name
          FROM tallies LEFT JOIN municipalities USING (cd_municipio) WHERE place_key IS NOT NULL)),
results AS (
    SELECT cd_municipio, sq_candidato, place_key, location_id, nr_votavel, nm_votavel, candidate,
           party, votes, total_votes_location, proportion
    FROM ({join_labels("tallies")}) LEFT JOIN directory USING (cd_municipio, place_key)),
summary AS (
    SELECT cd_municipio, sq_candidato,
           first(candidate ORDER BY candidate NULLS FIRST, party NULLS FIRST) AS candidate,
           first(party ORDER BY candidate NULLS FIRST, party NULLS FIRST) AS party,
           sum(votes)::BIGINT AS total_votes, count(DISTINCT location_id) AS locations,
           min(votes) AS min_abs_votes, max(votes) AS max_abs_votes,
           min(proportion) AS min_prop_votes, max(proportion) AS max_prop_votes
    FROM results GROUP BY cd_municipio, sq_candidato)"""


def registry_label_ctes(registry: str) -> str:
    return f"""
persons AS (
    SELECT DISTINCT sg_ue AS cd_municipio, sq_candidato, nm_urna_candidato, nr_candidato,
           sg_partido, nm_partido,
           nm_urna_candidato || ' - ' || nr_candidato || ' (' || sg_partido || ')'
           AS candidate_label
    FROM {registry}),
parties AS (
    SELECT DISTINCT sg_ue AS cd_municipio, nr_partido, sg_partido,
           nr_partido || ' - ' || sg_partido AS party_label
    FROM {registry})"""


def join_labels(table: str) -> str:
    return f"""
    SELECT r.*, coalesce(candidate_label, CASE nr_votavel WHEN '95' THEN 'BRANCO'
                WHEN '96' THEN 'NULO' ELSE 'Legenda: ' || party_label END) AS candidate,
           if(nr_votavel IN ('95', '96'), 'BRANCO/NULO', coalesce(party_label, nm_votavel)) AS party
    FROM {table} r LEFT JOIN persons USING (cd_municipio, sq_candidato)
    LEFT JOIN parties p ON p.cd_municipio = r.cd_municipio AND p.nr_partido = nr_votavel[:2]"""


def scoring(cte_name: str, table: str = "votes", office: str | None = None) -> str:
    """Build a CTE of valid lines with votes and a non-null municipality, adding ``place_key`` and ``party``."""
    return f"""
{cte_name} AS (
    SELECT *, {PLACE_KEY} AS place_key, nr_votavel[:2] AS party FROM {table}
    WHERE {IS_VALID} AND qt_votos > 0 AND cd_municipio IS NOT NULL
          {f"AND ds_cargo = '{office}'" if office else ""})"""


PLACE_KEY = "nm_local_votacao || ', ' || ds_local_votacao_endereco"
PUBLISHED_ADDRESS = normalize_text(
    "ds_local_votacao_endereco || coalesce(address_suffix, '')", ""
)
STREET_LOOKUP_TEXT = lookup_text("address || coalesce(address_suffix, '')")
RESULTS = results("votes", "candidates", "line_no")

SPELLINGS = f"""
spellings AS (
    SELECT DISTINCT cd_municipio, nm_local_votacao AS name, ds_local_votacao_endereco AS address
    FROM votes WHERE {all_not_null("cd_municipio, nm_local_votacao, ds_local_votacao_endereco")})"""

_NUMBER_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
BEST_HITS = f"""
hit_points AS (
    SELECT hit_id, tier, hit_rank, {lookup_text("address")} AS lookup_text,
           if(readable, try_cast(lat AS DOUBLE), NULL) AS lat,
           if(readable, try_cast(lon AS DOUBLE), NULL) AS lon
    FROM (SELECT *, regexp_full_match(lat, '{_NUMBER_PATTERN}') AND isfinite(try_cast(lat AS DOUBLE))
                AND regexp_full_match(lon, '{_NUMBER_PATTERN}') AND isfinite(try_cast(lon AS DOUBLE))
                AS readable FROM gazetteer)),
best_hits AS (
    SELECT lookup_text, tier, hit_id, count(*) OVER answer AS hits, lat, lon FROM hit_points
    WINDOW answer AS (PARTITION BY lookup_text, tier)
    QUALIFY row_number() OVER (answer ORDER BY hit_rank, hit_id) = 1)"""

LOOKED_UP_REGISTER = f"""
{BEST_HITS},
addressed AS (
    SELECT places.*, {STREET_LOOKUP_TEXT} AS lookup_text
    FROM places LEFT JOIN municipalities USING (cd_municipio)),
{looked_up("addressed")}"""

_JSON_NUMERIC_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"
LIST_ENTRIES = f"""
list_entries AS (
    SELECT file_id, position::INT AS position, cd_municipio, location_id,
           record ->> 'address' AS address, record ->> 'name' AS name,
           if(json_type(record, 'lat') IN {_JSON_NUMERIC_TYPES}, (record ->> 'lat')::DOUBLE, NULL) AS lat,
           if(json_type(record, 'lon') IN {_JSON_NUMERIC_TYPES}, (record ->> 'lon')::DOUBLE, NULL) AS lon
    FROM (SELECT file_id, cd_municipio, unnest(json_keys(body)) AS location_id,
                 unnest(json_extract(body, '$.*')) AS record,
                 generate_subscripts(json_keys(body), 1) AS position
          FROM (SELECT * REPLACE (if(json_valid(body), body, NULL) AS body) FROM place_files)))"""

GEOCODED_LISTS = f"""
{BEST_HITS}, {LIST_ENTRIES},
addressed AS (SELECT *, {lookup_text("address")} AS lookup_text FROM list_entries),
{looked_up("addressed")}, {separated_places_cte("looked_up", "file_id", "position")}"""

_TALLY_COLUMNS = [
    "cd_municipio",
    "ds_cargo",
    "sq_candidato",
    "nr_votavel",
    "nm_votavel",
    "qt_votos",
    "nm_local_votacao",
    "ds_local_votacao_endereco",
]
DELIVERED_VOTES = f"""
{parsed("vote_files", _TALLY_COLUMNS, ["nr_zona", "nr_secao"])},
counted_lines AS (
    SELECT * REPLACE (typed AS qt_votos), qt_votos IS NOT NULL AND typed IS NULL AS malformed
    FROM (SELECT *, if(regexp_full_match(qt_votos, '[+-]?[0-9]+'),
                       try_cast(qt_votos AS BIGINT), NULL) AS typed FROM vote_files_lines)),
delivered_votes AS (
    SELECT file_id, line_no, {SECTION_KEY}, {", ".join(_TALLY_COLUMNS[1:])}, sent_at
    FROM counted_lines WHERE well_shaped AND NOT malformed)"""

REGISTRY_FIELDS = "nm_urna_candidato, nr_candidato, sg_partido, nr_partido, nm_partido"
DELIVERED_REGISTRY = f"""
{parsed("registry_files", ["sg_ue", "sq_candidato", *REGISTRY_FIELDS.split(", ")])},
delivered_registry AS (
    SELECT * EXCLUDE (well_shaped) FROM registry_files_lines WHERE well_shaped)"""
