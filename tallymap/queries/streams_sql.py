"""DuckDB statements that compute the final output tables of the queries in ``streams``."""

from tallymap.queries import shared_sql as sql
from tallymap.queries.shared_sql import SECTION_KEY, TALLY_KEY, all_not_null

_WINDOW_START = "make_timestamp(epoch_us(counted_at) // 600000000 * 600000000)"

STREAM_VOTE_FILE_TOTALS = f"""
WITH {sql.DELIVERED_VOTES}
SELECT cd_municipio, ds_cargo, nr_votavel, count(DISTINCT file_id) AS files, count(*) AS lines,
       coalesce(sum(qt_votos), 0)::BIGINT AS votes
FROM delivered_votes
WHERE {all_not_null("cd_municipio, ds_cargo, nr_votavel")}
      AND file_id IN (SELECT min(file_id) FROM vote_files GROUP BY content, encoding)
GROUP BY ALL
"""

STREAM_PLACE_SHARES = f"""
SELECT *, {sql.rounded_share("votes", "total_votes_location")} AS proportion
FROM (SELECT *, sum(votes) OVER (PARTITION BY cd_municipio, place_key)::BIGINT
                AS total_votes_location
      FROM (SELECT cd_municipio, {sql.PLACE_KEY} AS place_key, sq_candidato,
                   coalesce(sum(qt_votos), 0)::BIGINT AS votes
            FROM votes WHERE {sql.IS_VALID} AND {all_not_null("cd_municipio, place_key")} GROUP BY ALL))
"""

STREAM_COUNT_PROGRESS = f"""
SELECT sg_uf, {_WINDOW_START} AS window_start,
       count(DISTINCT ({SECTION_KEY})) FILTER ({all_not_null(SECTION_KEY)}) AS sections, count(*) AS lines,
       coalesce(sum(qt_votos), 0)::BIGINT AS votes
FROM votes WHERE counted_at IS NOT NULL GROUP BY ALL
"""

STREAM_DISTINCT_TALLY_LINES = f"""
SELECT DISTINCT {TALLY_KEY}, qt_votos FROM votes WHERE {all_not_null(TALLY_KEY)}
"""

STREAM_GEOCODE_PLACES = f"""
WITH {sql.SPELLINGS}, {sql.BEST_HITS},
addressed AS (
    SELECT *, {sql.STREET_LOOKUP_TEXT} AS lookup_text, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon
    FROM spellings LEFT JOIN municipalities USING (cd_municipio)),
{sql.looked_up("addressed")}
SELECT cd_municipio, name, address, status, {sql.clamped("lat")} AS lat, {sql.clamped("lon")} AS lon
FROM looked_up
"""

STREAM_LEAD_CHANGES = f"""
WITH {sql.scoring("mayoral", office="Prefeito")},
ends AS (
    SELECT DISTINCT cd_municipio, {_WINDOW_START} + INTERVAL 10 MINUTE AS window_end FROM mayoral),
standings AS (
    SELECT cd_municipio, window_end, first(nr_votavel ORDER BY n DESC, nr_votavel) AS leader,
           max(n)::BIGINT AS leader_votes, sum(n)::BIGINT AS counted_votes
    FROM (SELECT cd_municipio, window_end, nr_votavel, sum(qt_votos) AS n
          FROM ends JOIN mayoral USING (cd_municipio)
          WHERE epoch_us(counted_at) < epoch_us(window_end) GROUP BY ALL)
    GROUP BY ALL)
SELECT cd_municipio, window_end, leader,
       lag(leader) OVER (PARTITION BY cd_municipio ORDER BY window_end) AS previous_leader,
       leader_votes, counted_votes
FROM standings QUALIFY leader IS DISTINCT FROM previous_leader
"""

STREAM_ZONE_COMPLETION = f"""
WITH listed AS (SELECT DISTINCT {SECTION_KEY} FROM section_rolls WHERE {all_not_null(SECTION_KEY)}),
reports AS (SELECT {SECTION_KEY}, min(epoch_us(counted_at)) AS first_us FROM votes GROUP BY ALL)
SELECT cd_municipio, nr_zona, count(*) AS expected, count(first_us) AS reported,
       if(count(first_us) = count(*), make_timestamp(max(first_us)), NULL) AS completed_at
FROM listed LEFT JOIN reports USING ({SECTION_KEY}) GROUP BY ALL
"""

STREAM_LATEST_CORRECTIONS = f"""
SELECT {TALLY_KEY}, change_id, make_timestamp(epoch_us(issued_at)) AS issued_at,
       op = 'delete' AS deleted, if(op = 'delete', NULL, qt_votos) AS qt_votos,
       count(DISTINCT change_id) OVER line AS changes
FROM vote_corrections WHERE {all_not_null(TALLY_KEY)} WINDOW line AS (PARTITION BY {TALLY_KEY})
QUALIFY row_number() OVER (line ORDER BY issued_at DESC, change_id DESC) = 1
"""

STREAM_CORRECTION_MATCHES = f"""
SELECT DISTINCT change_id, line_no, cd_municipio, coalesce(v.qt_votos, 0) AS old_votes,
       if(op = 'delete', 0, coalesce(c.qt_votos, 0)) AS new_votes, new_votes - old_votes AS delta
FROM vote_corrections c JOIN votes v USING ({TALLY_KEY})
WHERE epoch_us(issued_at) - epoch_us(counted_at) BETWEEN 0 AND 72 * 3600000000
"""
