"""DuckDB SQL equivalents of the queries in ``geocoding_steps``."""

from tallymap.queries import shared_sql as sql

_WITH_CLAUSE = f"""
WITH {sql.LOOKED_UP_REGISTER}, {sql.separated_places_cte("looked_up", "cd_municipio", "location_id")}"""

PENDING_PLACES = f"SELECT * FROM places WHERE {sql.IS_PENDING}"

TRIAL_TARGETS = f"""
SELECT location_id, cd_municipio, {sql.IS_PENDING} AND row_number() OVER (
           PARTITION BY cd_municipio, {sql.IS_PENDING} ORDER BY location_id) <= 5 AS target
FROM places
"""

LOOKUP_TEXTS = f"{_WITH_CLAUSE} SELECT location_id, address, lookup_text FROM addressed"

HIT_POINTS = f"{_WITH_CLAUSE} SELECT hit_id, lat, lon FROM hit_points"

ADDRESS_BOOK = f"""
{_WITH_CLAUSE}
SELECT * EXCLUDE (hits) FROM best_hits WHERE tier IN (1, 2) AND lat IS NOT NULL
QUALIFY tier = min(tier) OVER (PARTITION BY lookup_text)
"""

MERGED_REGISTER = f"""
{_WITH_CLAUSE} SELECT location_id, cd_municipio, name, address, lat, lon, status FROM looked_up
"""

FIRST_PASS = f"""
{_WITH_CLAUSE}
SELECT location_id, lookup_text, if(status = 'first', lat, NULL) AS lat,
       if(status = 'first', lon, NULL) AS lon
FROM looked_up WHERE target
"""

RETRIED_PLACES = f"""
{_WITH_CLAUSE} SELECT location_id, status, lat, lon FROM looked_up WHERE target AND status <> 'first'
"""

CLAMPED_REGISTER = f"""
{_WITH_CLAUSE}
SELECT location_id, status, base_lat AS lat, base_lon AS lon,
       coalesce(base_lat <> raw_lat OR base_lon <> raw_lon, false) AS clamped
FROM based
"""

CROWDED_PLACES = f"""
SELECT location_id, if({sql.all_not_null("lat, lon")}, nullif(count(*) OVER spot, 1), NULL) AS sharing,
       {sql.all_not_null("lat, lon")} AND location_id > min(location_id) OVER spot AS moved
FROM places WINDOW spot AS (PARTITION BY cd_municipio, {sql.point_key()})
"""

_LAT, _LON = sql.jitter_point("cd_municipio, location_id", "lat", "lon")
SCATTER_DESTINATIONS = f"""
SELECT location_id, {_LAT} AS lat, {_LON} AS lon
FROM (SELECT * FROM places JOIN municipalities USING (cd_municipio)
      WHERE lat BETWEEN south AND north AND lon BETWEEN west AND east)
"""

SEPARATED_REGISTER = f"""
{_WITH_CLAUSE} SELECT location_id, base_lat, base_lon, moved, lat, lon FROM separated
"""

GEOCODED_REGISTER = f"""
{_WITH_CLAUSE}
SELECT location_id, cd_municipio, name, address, status, raw_lat, raw_lon, lat, lon FROM separated
"""

WRITTEN_GEOCODED_LISTS = f"""
WITH {sql.GEOCODED_LISTS}
SELECT file_id, location_id, address, name, lat, lon, 'cleaned' AS list FROM separated
UNION ALL SELECT file_id, location_id, address, name, raw_lat, raw_lon, 'raw' FROM separated
"""
