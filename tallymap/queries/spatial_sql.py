"""DuckDB equivalents of the queries in ``spatial``, using brute-force pairwise comparison of places."""

from tallymap.queries.shared_sql import (
    IS_CANDIDATE,
    IS_MAPPABLE,
    distance,
    point_key,
    scoring,
)

_ITS_LINES = """
    p.cd_municipio = l.cd_municipio AND name = nm_local_votacao
    AND address = ds_local_votacao_endereco"""
_LISTED_ONCE = """
    QUALIFY row_number() OVER (PARTITION BY cd_municipio, name, address ORDER BY location_id) = 1"""
_KEPT = f"""
kept AS (
    SELECT places.* FROM places JOIN municipalities USING (cd_municipio)
    WHERE lat BETWEEN south AND north AND lon BETWEEN west AND east {_LISTED_ONCE})"""
_MAYORAL = f"""
{_KEPT}, {scoring("mayoral", office="Prefeito")},
counts AS (
    SELECT location_id, p.cd_municipio, lat, lon, nr_votavel, sum(qt_votos) AS n
    FROM kept p JOIN mayoral l ON {_ITS_LINES} GROUP BY ALL)"""

EXPORT_PLACE_GEOJSON = f"""
WITH {scoring("mayoral", office="Prefeito")}
SELECT location_id, cd_municipio, name, [lon, lat] AS coordinates,
       coalesce(sum(n), 0)::BIGINT AS valid_votes,
       first(nr_votavel ORDER BY n DESC, nr_votavel) AS leader
FROM (SELECT p.*, nr_votavel, sum(qt_votos) AS n
      FROM places p LEFT JOIN mayoral l ON {_ITS_LINES} GROUP BY ALL)
WHERE cd_municipio IS NOT NULL AND {IS_MAPPABLE} GROUP BY ALL
"""

MAP_TILE_TOTALS = f"""
WITH {scoring("council", office="Vereador")},
tiled AS (
    SELECT *, floor((lon + 180) / 360 * pow(2, zoom))::BIGINT AS tile_x,
           floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * pow(2, zoom))::BIGINT AS tile_y
    FROM (SELECT *, unnest(generate_series(4, 14))::INT AS zoom
          FROM (SELECT * FROM places WHERE {IS_MAPPABLE} {_LISTED_ONCE}))),
parties AS (
    SELECT zoom, tile_x, tile_y, party, sum(qt_votos)::BIGINT AS n
    FROM tiled p JOIN council l ON {_ITS_LINES} GROUP BY ALL)
SELECT zoom, tile_x, tile_y, places, coalesce(sum(n), 0)::BIGINT AS votes,
       first(party ORDER BY n DESC, party) AS leading_party, coalesce(max(n), 0) AS leading_votes
FROM (SELECT zoom, tile_x, tile_y, count(*) AS places FROM tiled GROUP BY ALL)
LEFT JOIN parties USING (zoom, tile_x, tile_y) GROUP BY ALL
"""

CANDIDATE_VOTE_CENTRES = f"""
WITH {_KEPT}, {scoring("scoring")},
points AS (
    SELECT p.cd_municipio, sq_candidato, lat AS y, lon AS x, qt_votos AS n
    FROM kept p JOIN scoring l ON {_ITS_LINES} WHERE {IS_CANDIDATE}),
centres AS (
    SELECT cd_municipio, sq_candidato, sum(n)::BIGINT AS located_votes,
           sum(n * y) / sum(n) AS lat, sum(n * x) / sum(n) AS lon
    FROM points GROUP BY ALL)
SELECT centres.*, round(111000 * sqrt(
           sum(n * (pow(y - lat, 2) + pow((x - lon) * cos(radians(lat)), 2))) / sum(n)))::BIGINT
       AS spread_m
FROM centres JOIN points USING (cd_municipio, sq_candidato) GROUP BY ALL
"""

NEAREST_PLACES = f"""
WITH mapped AS (SELECT * FROM places WHERE {IS_MAPPABLE})
SELECT location_id, row_number() OVER (
           PARTITION BY location_id ORDER BY round(distance_m, 3), neighbour_id)::INT AS position,
       neighbour_id, distance_m
FROM (SELECT a.location_id, b.location_id AS neighbour_id, {distance("a", "b")} AS distance_m
      FROM mapped a JOIN mapped b USING (cd_municipio) WHERE a.location_id <> b.location_id)
QUALIFY position <= 5
"""

SMOOTHED_MAYORAL_SHARES = f"""
WITH {_MAYORAL}
SELECT *, 100 * weighted_votes / sum(weighted_votes) OVER (PARTITION BY location_id) AS share
FROM (SELECT a.location_id, nr_votavel, sum(n * (1 - {distance("a", "b")} / 1000)) AS weighted_votes
      FROM kept a JOIN counts b USING (cd_municipio) WHERE {distance("a", "b")} < 1000 GROUP BY ALL)
"""

SHARE_AUTOCORRELATION = f"""
WITH {_MAYORAL},
fractions AS (
    SELECT location_id, cd_municipio, lat, lon, number,
           sum(if(nr_votavel = number, n, 0)) / sum(n) AS fraction
    FROM counts JOIN (SELECT DISTINCT cd_municipio, nr_votavel AS number FROM counts)
    USING (cd_municipio) GROUP BY ALL),
centred AS (
    SELECT *, fraction - avg(fraction) OVER (PARTITION BY cd_municipio, number) AS z
    FROM fractions),
spread AS (
    SELECT cd_municipio, number, count(*) AS places, sum(z * z) AS squares,
           min(fraction) < max(fraction) AS varies
    FROM centred GROUP BY ALL),
near AS (
    SELECT cd_municipio, number, count(*) AS n, sum(a.z * b.z) AS products
    FROM centred a JOIN centred b USING (cd_municipio, number)
    WHERE a.location_id <> b.location_id AND {distance("a", "b")} < 1000 GROUP BY ALL)
SELECT cd_municipio, number AS nr_votavel, places, coalesce(n, 0) AS pairs,
       if(varies, places / n * products / squares, NULL) AS morans_i
FROM spread LEFT JOIN near USING (cd_municipio, number)
"""

STRONGHOLD_REGIONS = f"""
WITH RECURSIVE {_MAYORAL},
led AS MATERIALIZED (
    SELECT location_id, cd_municipio, lat, lon,
           first(nr_votavel ORDER BY n DESC, nr_votavel) AS leader
    FROM counts GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a.location_id AS id, b.location_id AS next
    FROM led a JOIN led b USING (cd_municipio, leader) WHERE {distance("a", "b")} < 1000),
reach(location_id, id) AS (
    SELECT location_id, location_id FROM led
    UNION SELECT location_id, next FROM reach JOIN links USING (id))
SELECT location_id, cd_municipio, leader, min(id) AS region_id, count(*) AS region_places
FROM led JOIN reach USING (location_id) GROUP BY ALL
"""

# Input bounding boxes and Voronoi sites for ``place_catchment_areas``.
CATCHMENT_SITES = f"""
SELECT west, east, south, north, list((location_id, lon, lat)) AS sites
FROM (SELECT * FROM places JOIN municipalities USING (cd_municipio)
      WHERE lat BETWEEN south AND north AND lon BETWEEN west AND east
      QUALIFY location_id = min(location_id) OVER (PARTITION BY cd_municipio, {point_key()}))
WHERE west < east AND south < north GROUP BY cd_municipio, 1, 2, 3, 4
"""
