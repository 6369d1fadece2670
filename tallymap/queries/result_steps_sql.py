"""DuckDB SQL equivalents of the queries in ``result_steps``."""

from tallymap.queries import shared_sql as sql
from tallymap.queries.results_sql import BALLOT_LABELS

_WITH_CLAUSE = f"WITH {sql.RESULTS}"
_RESULT_KEY = "cd_municipio, sq_candidato, place_key"

MISSING_FIELDS = f"""
WITH {sql.DELIVERED_VOTES}
SELECT file_id, count(*) - count(COLUMNS(* EXCLUDE (file_id, line_no, sent_at)))
FROM delivered_votes GROUP BY file_id
"""

DELIVERED_COUNTS = f"""
WITH {sql.DELIVERED_VOTES}
SELECT file_id, line_no, qt_votos, malformed FROM counted_lines WHERE well_shaped
"""

_SELECT_LINES = (
    "SELECT * REPLACE (make_timestamp(epoch_us(counted_at)) AS counted_at) FROM votes"
)

MUNICIPALITY_LINES = f"{_SELECT_LINES} WHERE cd_municipio = '60011'"

MUNICIPALITY_REGISTRY = "SELECT * FROM candidates WHERE sg_ue = '60011'"

OFFICE_LINES = f"{_SELECT_LINES} WHERE ds_cargo = 'Prefeito'"

VALID_LINES = f"SELECT line_no, nr_votavel, qt_votos FROM votes WHERE {sql.IS_VALID}"

LINE_PLACE_KEYS = (
    f"SELECT line_no, cd_municipio, {sql.PLACE_KEY} AS place_key FROM votes"
)

LINE_PARTIES = "SELECT line_no, nr_votavel, nr_votavel[:2] AS party FROM votes"

PUBLISHED_ADDRESSES = f"""
SELECT DISTINCT cd_municipio, ds_local_votacao_endereco, {sql.PUBLISHED_ADDRESS} AS address
FROM votes LEFT JOIN municipalities USING (cd_municipio)
"""

VALID_VOTES_BY_PLACE = f"{_WITH_CLAUSE} SELECT * FROM totals"

TALLIES = f"""
{_WITH_CLAUSE}
SELECT {_RESULT_KEY}, nr_votavel, nm_votavel, ds_cargo, votes,
       if(place_key IS NULL, NULL, nm_local_votacao) AS nm_local_votacao,
       if(place_key IS NULL, NULL, ds_local_votacao_endereco) AS ds_local_votacao_endereco
FROM tallies
"""

TALLIES_WITH_TOTALS = f"""
{_WITH_CLAUSE} SELECT {_RESULT_KEY}, nr_votavel, votes, total_votes_location FROM tallies
"""

VOTE_SHARES = f"""
{_WITH_CLAUSE} SELECT {_RESULT_KEY}, nr_votavel, votes, total_votes_location, proportion FROM tallies
"""

SHARE_ROUNDING = f"""
{_WITH_CLAUSE}
SELECT DISTINCT votes, total_votes_location, 100 * votes / nullif(total_votes_location, 0) AS share,
       {sql.rounded_share("votes", "total_votes_location")} AS rounded_share
FROM tallies
"""

REGISTERED_CANDIDATES = (
    f"{_WITH_CLAUSE} SELECT * EXCLUDE (candidate_label) FROM persons"
)

REGISTERED_PARTIES = f"{_WITH_CLAUSE} SELECT * EXCLUDE (party_label) FROM parties"

CANDIDATE_LABELS_SQL = (
    f"{_WITH_CLAUSE} SELECT cd_municipio, sq_candidato, candidate_label FROM persons"
)

PARTY_LABELS = (
    f"{_WITH_CLAUSE} SELECT cd_municipio, nr_partido, party_label FROM parties"
)

TALLIES_WITH_CANDIDATES = f"""
{_WITH_CLAUSE}
SELECT {_RESULT_KEY}, votes, candidate_label
FROM tallies LEFT JOIN persons USING (cd_municipio, sq_candidato)
"""

TALLIES_WITH_PARTIES = f"""
{_WITH_CLAUSE}
SELECT {_RESULT_KEY}, nr_votavel, votes, party_label
FROM (SELECT *, nr_votavel[:2] AS nr_partido FROM tallies)
LEFT JOIN parties USING (cd_municipio, nr_partido)
"""

DISPLAYED_CANDIDATES = f"""
SELECT DISTINCT cd_municipio, sq_candidato, nr_votavel, candidate FROM ({BALLOT_LABELS})
"""

DISPLAYED_PARTIES = (
    f"SELECT DISTINCT cd_municipio, nr_votavel, party FROM ({BALLOT_LABELS})"
)

DISTINCT_PLACES = f"{_WITH_CLAUSE} SELECT * EXCLUDE (location_id) FROM directory"

SORTED_PLACES = f"""
SELECT *, row_number() OVER (ORDER BY cd_municipio, place_key, address, name) AS position
FROM ({DISTINCT_PLACES})
"""

LOCATION_IDS = (
    f"{_WITH_CLAUSE} SELECT cd_municipio, place_key, location_id FROM directory"
)

TALLIES_WITH_LOCATION_IDS = f"""
{_WITH_CLAUSE}
SELECT {_RESULT_KEY}, location_id, votes
FROM tallies LEFT JOIN directory USING (cd_municipio, place_key)
"""

RECORD_ROWS = f"""
{_WITH_CLAUSE}
SELECT cd_municipio, sq_candidato, location_id, votes, proportion, total_votes_location FROM results
"""

RECORD_TEXTS = f"""
SELECT cd_municipio, sq_candidato,
       to_json(struct_pack(location_id, votes, proportion, total_votes_location))::VARCHAR AS record
FROM ({RECORD_ROWS})
"""

SORTED_SUMMARY = f"""
{_WITH_CLAUSE}
SELECT *, row_number() OVER (PARTITION BY cd_municipio ORDER BY sq_candidato NULLS FIRST) AS position
FROM summary
"""

WRITTEN_PLACE_LISTS = f"""
{_WITH_CLAUSE}
SELECT cd_municipio, location_id::VARCHAR AS location_id, address, name, NULL::DOUBLE AS lat,
       NULL::DOUBLE AS lon
FROM directory
"""

WRITTEN_RECORDS = RECORD_ROWS

WRITTEN_SUMMARIES = f"""
{_WITH_CLAUSE}
SELECT cd_municipio,
       'cd_municipio,sq_candidato,candidate,party,total_votes,locations,'
       || 'min_abs_votes,max_abs_votes,min_prop_votes,max_prop_votes' AS header,
       count(*) + 1 AS lines
FROM summary GROUP BY cd_municipio
"""
