"""DuckDB SQL equivalents of the queries in ``ingestion``."""

from tallymap.queries import shared_sql as sql
from tallymap.queries.shared_sql import (
    REGISTRY_FIELDS,
    SECTION_KEY,
    TALLY_KEY,
    all_not_null,
)

SCAN_VOTE_FILES = (
    f"WITH {sql.DELIVERED_VOTES} SELECT * EXCLUDE (sent_at) FROM delivered_votes"
)

SCAN_REGISTRY_FILES = f"""
WITH {sql.DELIVERED_REGISTRY} SELECT * EXCLUDE (sent_at) FROM delivered_registry
"""

SCAN_PLACE_FILES = f"WITH {sql.LIST_ENTRIES} SELECT * FROM list_entries"

VALIDATE_VOTE_FILES = f"""
WITH {sql.DELIVERED_VOTES},
files AS (
    SELECT file_id, status,
           nullif(min(file_id) OVER (PARTITION BY content), file_id) AS duplicate_of
    FROM vote_files_status)
SELECT file_id, status, count(*) FILTER (well_shaped AND NOT malformed) AS accepted,
       count(*) FILTER (NOT well_shaped) AS bad_shape,
       count(*) FILTER (well_shaped AND malformed) AS bad_count,
       coalesce(sum(qt_votos) FILTER (well_shaped), 0)::BIGINT AS votes, duplicate_of
FROM files LEFT JOIN counted_lines USING (file_id) GROUP BY ALL
"""

LOAD_VOTE_DELIVERIES = f"""
WITH {sql.DELIVERED_VOTES},
delivered AS (
    SELECT {SECTION_KEY}, file_id, qt_votos FROM delivered_votes WHERE {all_not_null(SECTION_KEY)}
    QUALIFY rank() OVER (PARTITION BY {SECTION_KEY} ORDER BY sent_at DESC, file_id DESC) = 1)
SELECT {SECTION_KEY}, file_id AS source_file_id, count(*) AS lines,
       coalesce(sum(qt_votos), 0)::BIGINT AS votes
FROM (SELECT * FROM delivered
      UNION ALL SELECT {SECTION_KEY}, NULL, qt_votos FROM votes ANTI JOIN delivered USING ({SECTION_KEY}))
GROUP BY ALL
"""

_LINE_COLUMNS = (
    f"{TALLY_KEY}, sq_candidato, qt_votos, nm_local_votacao, ds_local_votacao_endereco"
)
APPLY_VOTE_CORRECTIONS = f"""
WITH latest AS (
    SELECT * FROM vote_corrections WHERE {all_not_null(TALLY_KEY)}
    QUALIFY row_number() OVER (
        PARTITION BY {TALLY_KEY} ORDER BY issued_at DESC, change_id DESC) = 1)
SELECT line_no, NULL::BIGINT AS change_id, {_LINE_COLUMNS} FROM votes ANTI JOIN latest USING ({TALLY_KEY})
UNION ALL SELECT NULL, change_id, {_LINE_COLUMNS} FROM latest WHERE op <> 'delete'
"""

FINAL_COUNT_JOB = f"""
WITH {sql.DELIVERED_VOTES},
delivered AS (
    SELECT {TALLY_KEY}, qt_votos, line_no FROM delivered_votes WHERE {all_not_null(SECTION_KEY)}
    QUALIFY rank() OVER (PARTITION BY {SECTION_KEY} ORDER BY sent_at DESC, file_id DESC) = 1),
merged AS (
    FROM delivered UNION ALL SELECT {TALLY_KEY}, qt_votos, line_no FROM votes ANTI JOIN delivered USING ({SECTION_KEY})),
firsts AS (
    FROM merged QUALIFY NOT ({all_not_null(TALLY_KEY)}) OR row_number() OVER (PARTITION BY {TALLY_KEY} ORDER BY line_no) = 1),
latest AS (
    FROM vote_corrections WHERE {all_not_null(TALLY_KEY)}
    QUALIFY row_number() OVER (PARTITION BY {TALLY_KEY} ORDER BY issued_at DESC, change_id DESC) = 1),
stages AS (
    SELECT 0 AS stage, {TALLY_KEY}, qt_votos FROM votes
    UNION ALL SELECT 1, {TALLY_KEY}, qt_votos FROM merged
    UNION ALL SELECT 2, {TALLY_KEY}, qt_votos FROM firsts
    UNION ALL SELECT 3, {TALLY_KEY}, qt_votos FROM firsts ANTI JOIN latest USING ({TALLY_KEY})
    UNION ALL SELECT 3, {TALLY_KEY}, qt_votos FROM latest WHERE op <> 'delete'),
sums AS (
    SELECT cd_municipio, ds_cargo, nr_votavel, count(*) FILTER (stage = 3) AS final_lines,
           {", ".join(f"coalesce(sum(qt_votos) FILTER (stage = {n}), 0)::BIGINT AS s{n}" for n in range(4))}
    FROM stages GROUP BY ALL)
SELECT cd_municipio, ds_cargo, nr_votavel, s0 AS stored_votes, s1 - s0 AS delivery_delta, s2 - s1 AS repeat_delta,
       s3 - s2 AS correction_delta, final_lines, s3 AS final_votes
FROM sums
"""


def _build_place_results_sql(table: str, prefix: str) -> str:
    return f"""
    SELECT cd_municipio, sq_candidato, place_key,
           coalesce(sum(qt_votos), 0)::BIGINT AS {prefix}_votes,
           coalesce(sum(sum(qt_votos) FILTER ({sql.IS_VALID}))
                    OVER (PARTITION BY cd_municipio, place_key), 0)::BIGINT AS {prefix}_total
    FROM (SELECT *, {sql.PLACE_KEY} AS place_key FROM {table})
    WHERE {all_not_null("cd_municipio, sq_candidato, place_key")} GROUP BY 1, 2, 3"""


REFRESH_CORRECTED_RESULTS = f"""
WITH corrected AS ({APPLY_VOTE_CORRECTIONS})
SELECT cd_municipio, sq_candidato, place_key,
       CASE WHEN old_votes IS NULL THEN 'added' WHEN new_votes IS NULL THEN 'removed'
            ELSE 'updated' END AS change, old_votes, old_total, new_votes, new_total
FROM ({_build_place_results_sql("votes", "old")})
FULL JOIN ({_build_place_results_sql("corrected", "new")}) USING (cd_municipio, sq_candidato, place_key)
WHERE old_votes IS DISTINCT FROM new_votes OR old_total IS DISTINCT FROM new_total
"""

UPSERT_CANDIDATE_REGISTRY = f"""
WITH {sql.DELIVERED_REGISTRY},
earlier AS (
    SELECT sg_ue, sq_candidato,
           first(struct_pack({REGISTRY_FIELDS}) ORDER BY {REGISTRY_FIELDS}) AS was
    FROM candidates WHERE {all_not_null("sg_ue, sq_candidato")} GROUP BY ALL),
later AS (
    SELECT sg_ue, sq_candidato, first(struct_pack({REGISTRY_FIELDS})
           ORDER BY sent_at DESC, file_id DESC, line_no DESC) AS becomes
    FROM delivered_registry WHERE {all_not_null("sg_ue, sq_candidato")} GROUP BY ALL)
SELECT sg_ue, sq_candidato, unnest(coalesce(becomes, was)),
       CASE WHEN was IS NULL THEN 'inserted' WHEN becomes IS NULL THEN 'kept'
            WHEN was IS DISTINCT FROM becomes THEN 'updated' ELSE 'unchanged' END AS outcome
FROM earlier FULL JOIN later USING (sg_ue, sq_candidato)
"""

UPSERT_PLACE_REGISTER = f"""
WITH {sql.SPELLINGS}
SELECT places.*, if(spellings.name IS NULL, 'unused', 'in_use') AS status
FROM places LEFT JOIN spellings USING (cd_municipio, name, address)
UNION ALL
SELECT (SELECT coalesce(max(location_id), 0) FROM places)
       + row_number() OVER (ORDER BY cd_municipio, name, address), *, NULL, NULL, 'new'
FROM spellings ANTI JOIN places USING (cd_municipio, name, address)
"""
