"""DuckDB SQL equivalents of the queries in ``geocoding``."""

from tallymap.queries import shared_sql as sql

BEST_GEOCODE_HITS = f"WITH {sql.BEST_HITS} SELECT * FROM best_hits"

PENDING_LOOKUP_ADDRESSES = f"""
WITH {sql.LOOKED_UP_REGISTER}
SELECT lookup_text, count(*) AS places, min(location_id) AS first_location_id
FROM addressed WHERE {sql.IS_PENDING} GROUP BY ALL
"""

GEOCODE_COVERAGE = f"""
WITH {sql.LOOKED_UP_REGISTER}
SELECT cd_municipio, count(*) AS places, count(*) FILTER (target) AS targets,
       count(*) FILTER (target AND status <> 'first') AS retried,
       count(*) FILTER (target AND status <> 'missed') AS successes,
       count(*) FILTER (status <> 'missed') / count(*) AS coverage
FROM looked_up GROUP BY ALL
"""

CLAMP_PLACES_TO_BOUNDS = f"""
WITH {sql.separated_places_cte("places", "cd_municipio", "location_id")}
SELECT location_id, cd_municipio, base_lat AS lat, base_lon AS lon,
       coalesce(base_lat <> raw_lat OR base_lon <> raw_lon, false) AS clamped
FROM based
"""

SEPARATE_COINCIDENT_PLACES = f"""
WITH {sql.separated_places_cte("places", "cd_municipio", "location_id")}
SELECT location_id, base_lat, base_lon, moved, lat, lon FROM separated
"""

GEOCODE_PLACES_JOB = f"""
WITH {sql.GEOCODED_LISTS}
SELECT file_id, position, location_id, status, raw_lat, raw_lon, moved, lat, lon FROM separated
"""

GEOCODE_SAMPLE_RUN = f"""
WITH {sql.GEOCODED_LISTS}
SELECT file_id, position, location_id, lookup_text, status, lat, lon FROM looked_up WHERE target
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY position) <= 5
"""

GEOCODE_RESUME_JOB = f"""
WITH {sql.LOOKED_UP_REGISTER}
SELECT location_id, cd_municipio, name, address, lat, lon, status FROM looked_up
"""

# Input points for ``separate_until_distinct``.
STORED_POINTS_IN_BOX = f"""
SELECT location_id, lat, lon, west, east, south, north,
       location_id > min(location_id) OVER (PARTITION BY cd_municipio, {sql.point_key()}) AS collides
FROM places JOIN municipalities USING (cd_municipio)
WHERE lat BETWEEN south AND north AND lon BETWEEN west AND east
"""

# All candidate pairs for ``fuzzy_geocode_matches``. Omits edit distance, which DuckDB computes over bytes.
MISSED_PLACES_AND_HITS = f"""
WITH {sql.LOOKED_UP_REGISTER}
SELECT location_id, p.lookup_text, tier, hit_id, h.lookup_text AS matched_text, h.lat, h.lon
FROM looked_up p JOIN municipalities USING (cd_municipio)
JOIN best_hits h ON ends_with(h.lookup_text, address_suffix)
WHERE status = 'missed' AND address IS NOT NULL AND tier IN (1, 2) AND h.lat IS NOT NULL
"""
