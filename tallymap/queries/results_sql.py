"""DuckDB SQL equivalents of the queries in ``results``."""

from tallymap.queries import shared_sql as sql
from tallymap.sinks.products import RECORD_FIELDS, SUMMARY_FIELDS

CANDIDATE_PLACE_RESULTS = f"WITH {sql.RESULTS} SELECT * FROM results"

PLACE_DIRECTORY = f"WITH {sql.RESULTS} SELECT * FROM directory"

LOCATION_ID_CROSSWALK = f"""
SELECT cd_municipio, place_key, address, name, a.location_id AS earlier_id, b.location_id AS later_id
FROM ({PLACE_DIRECTORY}) a
FULL JOIN (WITH {sql.results("runoff_votes", "candidates", "line_no")} SELECT * FROM directory) b
USING (cd_municipio, place_key, address, name)
"""

CANDIDATE_SUMMARY = f"WITH {sql.RESULTS} SELECT * FROM summary"

OFFICE_RESULTS = f"""
WITH {sql.results("(SELECT * FROM votes WHERE ds_cargo = 'Vereador')", "candidates", "line_no")}
SELECT cd_municipio, sq_candidato, place_key, nr_votavel, ds_cargo, votes, total_votes_location,
       proportion
FROM tallies
"""

BALLOT_LABELS = f"""
WITH {sql.registry_label_ctes("candidates")},
options AS (
    SELECT DISTINCT cd_municipio, sq_candidato, nr_votavel, nm_votavel
    FROM votes WHERE cd_municipio IS NOT NULL)
{sql.join_labels("options")}
"""

EXPORT_CANDIDATE_RECORDS = f"""
WITH {sql.RESULTS}
SELECT cd_municipio, sq_candidato, count(*) AS record_count,
       list(struct_pack(location_id, votes, proportion, total_votes_location)
            ORDER BY location_id NULLS FIRST) AS records
FROM results GROUP BY ALL
"""

ELECTION_RESULTS_JOB = f"""
WITH {sql.DELIVERED_VOTES}, {sql.DELIVERED_REGISTRY},
{sql.results("delivered_votes", "delivered_registry", "file_id, line_no")}
SELECT * EXCLUDE (cd_municipio) FROM summary WHERE cd_municipio = '60011'
"""

NATIONAL_RESULTS_JOB = f"""
WITH {sql.RESULTS}
SELECT cd_municipio, count(DISTINCT location_id) AS places,
       count(DISTINCT [sq_candidato]) AS candidates, count(*) AS records,
       sum(votes)::BIGINT AS total_votes
FROM results GROUP BY ALL
"""

RESULTS_MAP_JOB = f"""
WITH {sql.RESULTS}, {sql.BEST_HITS},
addressed AS (
    SELECT *, {sql.lookup_text("address")} AS lookup_text, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon
    FROM directory LEFT JOIN totals USING (cd_municipio, place_key)),
{sql.looked_up("addressed")}, {sql.separated_places_cte("looked_up", "cd_municipio", "location_id")}
SELECT cd_municipio, location_id, name, total_votes_location AS valid_votes,
       base_lat AS found_lat, base_lon AS found_lon, moved, lat, lon
FROM separated
"""


def _escape_path_segment(column: str) -> str:
    return rf"""if({column} IS NULL, 'None', coalesce(array_to_string(list_transform(
        regexp_extract_all(hex({column}), '..'),
        lambda byte: if(regexp_full_match(byte, '3\d|2D'), chr(('0x' || byte)::INT), '%' || byte)), ''), ''))"""


def _site_files_sql(votes_table: str) -> str:
    return f"""
    WITH {sql.results(votes_table, "candidates", "line_no")}, {sql.BEST_HITS},
    addressed AS (
        SELECT *, {sql.lookup_text("address")} AS lookup_text, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon FROM directory),
    {sql.looked_up("addressed")},
    lists AS (
        SELECT cd_municipio, count(location_id) AS entries, count(lat) AS located
        FROM (SELECT DISTINCT cd_municipio FROM results) LEFT JOIN looked_up USING (cd_municipio) GROUP BY ALL)
    SELECT cd_municipio, 'candidates.csv' AS name, count(*) AS entries, sum(total_votes)::BIGINT AS votes,
           NULL::BIGINT AS located
    FROM summary GROUP BY cd_municipio
    UNION ALL
    SELECT cd_municipio, 'processed/votes_' || {_escape_path_segment("sq_candidato")} || '.json', count(*), sum(votes)::BIGINT, NULL
    FROM results GROUP BY cd_municipio, sq_candidato
    UNION ALL
    SELECT cd_municipio, 'processed/voting_locations' || unnest(['', '_geocoded', '_geocoded_cleaned']) || '.json',
           entries, NULL, unnest([0, located, located])
    FROM lists"""


REPUBLISH_SITE_JOB = f"""
WITH first_vote AS ({_site_files_sql("votes")}), runoff AS ({_site_files_sql("runoff_votes")})
SELECT edition, 'data_' || {_escape_path_segment("cd_municipio")} || '/' || name AS path, entries, votes, located
FROM (SELECT 1 AS edition, * FROM first_vote UNION ALL SELECT 2, * FROM runoff
      UNION ALL SELECT 2, * FROM first_vote ANTI JOIN runoff USING (cd_municipio))
"""


def _release_files_sql(votes_table: str, order: str) -> str:
    """Build SQL for each output file's path, entry count, vote total and order-independent content fingerprint."""

    def fingerprint_sql(*fields: str) -> str:
        return f"list_sort(list(json_array({', '.join(fields)})::VARCHAR))"

    return f"""
    WITH {sql.results(votes_table, "candidates", order)}
    SELECT 'data_' || {_escape_path_segment("cd_municipio")} || '/' || name AS path, entries, votes, content
    FROM (SELECT cd_municipio, 'candidates.csv' AS name, count(*) AS entries, sum(total_votes)::BIGINT AS votes,
                 {fingerprint_sql(*SUMMARY_FIELDS)} AS content
          FROM summary GROUP BY cd_municipio
          UNION ALL
          SELECT cd_municipio, 'processed/votes_' || {_escape_path_segment("sq_candidato")} || '.json', count(*),
                 sum(votes)::BIGINT, {fingerprint_sql(*RECORD_FIELDS)}
          FROM results GROUP BY cd_municipio, sq_candidato
          UNION ALL
          SELECT cd_municipio, 'processed/voting_locations.json', count(location_id), NULL,
                 {fingerprint_sql("location_id", "address", "name")}
          FROM (SELECT DISTINCT cd_municipio FROM results) LEFT JOIN directory USING (cd_municipio)
          GROUP BY cd_municipio)"""


DEPLOY_SITE_JOB = f"""
WITH latest AS (
    SELECT * FROM vote_corrections WHERE {sql.all_not_null(sql.TALLY_KEY)}
    QUALIFY row_number() OVER (PARTITION BY {sql.TALLY_KEY} ORDER BY issued_at DESC, change_id DESC) = 1),
corrected AS (
    SELECT * FROM votes ANTI JOIN latest USING ({sql.TALLY_KEY})
    UNION ALL BY NAME SELECT * FROM latest WHERE op <> 'delete'),
counted AS ({_release_files_sql("votes", "line_no")}),
recounted AS ({_release_files_sql("corrected", "line_no NULLS LAST, change_id")})
SELECT path, CASE WHEN a.content IS NULL THEN 'added' WHEN b.content IS NULL THEN 'withdrawn'
                  WHEN a.content = b.content THEN 'kept' ELSE 'replaced' END AS action, b.entries, b.votes
FROM counted a FULL JOIN recounted b USING (path)
"""
