"""DuckDB SQL equivalents of the queries in ``audits``."""

from tallymap.queries import shared_sql as sql
from tallymap.queries.shared_sql import SECTION_KEY, TALLY_KEY, all_not_null

REGISTRY_CONFLICTS = """
SELECT kind, sg_ue, code, count(DISTINCT variant) AS variants, count(*) AS registry_rows
FROM (SELECT 'candidate' AS kind, sg_ue, sq_candidato AS code,
             [nm_urna_candidato, nr_candidato, sg_partido, nm_partido] AS variant FROM candidates
      UNION ALL SELECT 'party', sg_ue, nr_partido, [sg_partido] FROM candidates
      UNION ALL SELECT 'ballot_number', sg_ue, nr_candidato, [sq_candidato] FROM candidates)
WHERE sg_ue IS NOT NULL AND code IS NOT NULL GROUP BY ALL HAVING variants > 1
"""

UNMATCHED_CANDIDATES = f"""
WITH registered AS (SELECT DISTINCT sg_ue AS cd_municipio, sq_candidato FROM candidates)
SELECT * FROM (
    SELECT cd_municipio, sq_candidato, 'unregistered' AS problem, count(*) AS lines,
           coalesce(sum(qt_votos), 0)::BIGINT AS votes
    FROM votes ANTI JOIN registered USING (cd_municipio, sq_candidato) GROUP BY ALL
    UNION ALL
    SELECT *, 'no_lines', 0, 0 FROM registered ANTI JOIN votes USING (cd_municipio, sq_candidato))
WHERE cd_municipio IS NOT NULL AND {sql.IS_CANDIDATE}
"""

REPEATED_TALLY_LINES = f"""
SELECT {TALLY_KEY}, count(*) AS lines, min(line_no) AS first_line_no,
       coalesce(list_sum(list(qt_votos ORDER BY line_no)[2:]), 0)::BIGINT AS surplus_votes,
       count(DISTINCT [qt_votos]) > 1 AS conflicting
FROM votes WHERE {all_not_null(TALLY_KEY)} GROUP BY ALL HAVING lines > 1
"""

SECTION_TOTAL_AUDIT = f"""
WITH reported AS (
    SELECT {SECTION_KEY}, coalesce(sum(qt_votos) FILTER (ds_cargo = 'Prefeito'), 0)::BIGINT AS mayor,
           coalesce(sum(qt_votos) FILTER (ds_cargo = 'Vereador'), 0)::BIGINT AS council
    FROM votes GROUP BY ALL),
rolls AS (SELECT {SECTION_KEY}, max(qt_eleitores) AS electorate FROM section_rolls GROUP BY ALL)
SELECT {SECTION_KEY}, coalesce(mayor, 0) AS mayor_votes, coalesce(council, 0) AS council_votes,
       electorate,
       CASE WHEN mayor IS NULL THEN 'not_reported' WHEN electorate IS NULL THEN 'no_roll'
            WHEN mayor > electorate OR council > electorate THEN 'over_electorate'
            WHEN mayor <> council THEN 'offices_differ' ELSE 'ok' END AS finding
FROM reported FULL JOIN rolls USING ({SECTION_KEY}) WHERE {all_not_null(SECTION_KEY)}
"""

AMBIGUOUS_PLACE_KEYS = f"""
SELECT cd_municipio, {sql.PLACE_KEY} AS place_key,
       list_sort(list(DISTINCT nm_local_votacao)) AS names, count(*) AS lines,
       coalesce(sum(qt_votos), 0)::BIGINT AS votes
FROM votes WHERE {all_not_null("cd_municipio, place_key")} GROUP BY ALL HAVING len(names) > 1
"""

LAST_DIGIT_TEST = f"""
WITH contests AS (
    SELECT cd_municipio, ds_cargo, count(*) AS lines, histogram(qt_votos % 10) AS seen
    FROM votes WHERE {sql.IS_VALID} AND qt_votos >= 20 AND {all_not_null("cd_municipio, ds_cargo")}
    GROUP BY ALL HAVING lines >= 50)
SELECT *, list_sum([pow(n - lines / 10, 2) / (lines / 10) FOR n IN digit_counts]) AS chi_square
FROM (SELECT * EXCLUDE (seen), [coalesce(seen[d], 0)::BIGINT FOR d IN range(10)] AS digit_counts
      FROM contests)
"""

COORDINATE_COLLISIONS = """
SELECT cd_municipio, round_even(lat * 1e6, 0)::BIGINT AS lat_key,
       round_even(lon * 1e6, 0)::BIGINT AS lon_key, count(*) AS places,
       min(location_id) AS kept_id, list(location_id ORDER BY location_id)[2:] AS other_ids
FROM places WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL HAVING count(*) > 1
"""

MISPLACED_PLACES = f"""
WITH mapped AS (SELECT * FROM places WHERE {sql.IS_MAPPABLE}),
centres AS (
    SELECT cd_municipio, median(lat) AS lat, median(lon) AS lon
    FROM mapped GROUP BY ALL HAVING count(*) >= 5)
SELECT *, greatest(5 * median(distance_m) OVER (PARTITION BY cd_municipio), 1000) AS limit_m
FROM (SELECT location_id, cd_municipio, {sql.distance("mapped", "centres")} AS distance_m
      FROM mapped JOIN centres USING (cd_municipio))
QUALIFY distance_m > limit_m
"""

COORDINATE_REPAIRS = f"""
WITH outside AS (
    SELECT * FROM places JOIN municipalities USING (cd_municipio)
    WHERE NOT {sql.IS_PENDING} AND NOT (lat BETWEEN south AND north AND lon BETWEEN west AND east)),
attempts AS (
    SELECT *, [0] AS turn, 'swapped_axes' AS mistake, lon AS y, lat AS x FROM outside
    UNION ALL SELECT outside.*, [n], 'wrong_sign', a * lat, b * lon
    FROM outside, (VALUES (1, -1, 1), (2, 1, -1), (3, -1, -1)) signs(n, a, b)
    UNION ALL SELECT outside.*, [4, a, b], 'decimal_point', lat / pow(10, a), lon / pow(10, b)
    FROM outside, range(8) lat_digits(a), range(8) lon_digits(b)),
repairs AS (
    SELECT location_id, mistake, y AS repaired_lat, x AS repaired_lon
    FROM attempts WHERE y BETWEEN south AND north AND x BETWEEN west AND east
    QUALIFY turn = min(turn) OVER (PARTITION BY location_id))
SELECT location_id, cd_municipio, lat, lon, mistake, repaired_lat, repaired_lon
FROM outside LEFT JOIN repairs USING (location_id)
"""

UNMAPPED_VOTES = f"""
WITH {sql.BEST_HITS},
addressed AS (
    SELECT *, {sql.lookup_text(sql.PUBLISHED_ADDRESS)} AS lookup_text, coalesce(qt_votos, 0) AS n,
           {sql.PLACE_KEY} IS NOT NULL AS placed, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon
    FROM votes LEFT JOIN municipalities USING (cd_municipio)
    WHERE {sql.IS_VALID} AND cd_municipio IS NOT NULL),
{sql.looked_up("addressed")}
SELECT cd_municipio, sum(n)::BIGINT AS valid_votes, sum(if(placed, 0, n))::BIGINT AS placeless,
       sum(if(placed AND lat IS NULL, n, 0))::BIGINT AS missed,
       sum(if(placed AND NOT (lat BETWEEN south AND north AND lon BETWEEN west AND east), n, 0))::BIGINT
       AS misplaced,
       100 * (valid_votes - placeless - missed - misplaced) / nullif(valid_votes, 0) AS mapped_share
FROM looked_up GROUP BY cd_municipio
"""

RESOLVE_PLACE_IDENTITIES = rf"""
WITH RECURSIVE {sql.SPELLINGS},
folded AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY cd_municipio, name, address) AS id,
           nullif(regexp_replace(upper(name), '[^\pL\p{{Nd}}]', '', 'g'), '') AS bare_name,
           nullif(regexp_replace(upper(address), '[^\pL\p{{Nd}}]', '', 'g'), '') AS bare_address
    FROM spellings),
links AS MATERIALIZED (
    SELECT a.id, b.id AS next FROM folded a JOIN folded b USING (cd_municipio)
    WHERE a.bare_name = b.bare_name OR a.bare_address = b.bare_address),
reach(origin, id) AS (
    SELECT id, id FROM folded UNION SELECT origin, next FROM reach JOIN links USING (id))
SELECT own.cd_municipio, own.name, own.address, site.name AS site_name,
       site.address AS site_address, size AS spellings
FROM (SELECT origin, min(id) AS least_id, count(*) AS size FROM reach GROUP BY origin)
JOIN folded own ON own.id = origin JOIN folded site ON site.id = least_id
"""
