"""DuckDB SQL equivalents of the queries in ``reports``."""

from tallymap.queries import shared_sql as sql
from tallymap.queries.shared_sql import IS_CANDIDATE, SECTION_KEY, all_not_null, scoring

_CANDIDACY_KEY = "cd_municipio, ds_cargo, sq_candidato"
_PLACE_CONTEST_KEY = "cd_municipio, place_key, ds_cargo"

_VALID_CTE = f"""
valid AS (
    SELECT *, {sql.PLACE_KEY} AS place_key, nr_votavel[:2] AS party, coalesce(qt_votos, 0) AS n
    FROM votes WHERE {sql.IS_VALID} AND {all_not_null(_PLACE_CONTEST_KEY)})"""

_SHARES_CTES = f"""
{scoring("scoring")},
summed AS (
    SELECT {_CANDIDACY_KEY}, place_key, sum(qt_votos)::BIGINT AS votes
    FROM scoring WHERE {all_not_null(_PLACE_CONTEST_KEY)} GROUP BY ALL),
shares AS (
    SELECT *, 100 * votes / sum(votes) OVER (PARTITION BY {_PLACE_CONTEST_KEY}) AS share,
           100 * sum(votes) OVER (PARTITION BY {_CANDIDACY_KEY})
           / sum(votes) OVER (PARTITION BY cd_municipio, ds_cargo) AS overall
    FROM summed QUALIFY {IS_CANDIDATE})"""

_BOTH_ROUNDS_CTES = f"""
{scoring("first_vote", "votes", "Prefeito")}, {scoring("runoff", "runoff_votes", "Prefeito")}"""

PLACE_WINNERS = f"""
WITH {_VALID_CTE},
ranked AS (
    SELECT {_PLACE_CONTEST_KEY}, sum(n)::BIGINT AS valid_votes,
           list(struct_pack(sq_candidato, n) ORDER BY n DESC, sq_candidato)
           FILTER (n > 0 AND {IS_CANDIDATE}) AS top
    FROM (SELECT {_PLACE_CONTEST_KEY}, sq_candidato, sum(n)::BIGINT AS n FROM valid GROUP BY ALL)
    GROUP BY ALL)
SELECT * EXCLUDE (top), top[1].sq_candidato AS winner, coalesce(top[1].n, 0) AS winner_votes,
       top[2].sq_candidato AS runner_up, coalesce(top[2].n, 0) AS runner_up_votes,
       100 * (winner_votes - runner_up_votes) / nullif(valid_votes, 0) AS margin
FROM ranked
"""

PARTY_SHARES_BY_PLACE = f"""
WITH {_VALID_CTE}
SELECT {_PLACE_CONTEST_KEY}, party,
       (SELECT min(sg_partido) FROM candidates WHERE sg_ue = cd_municipio AND nr_partido = party)
       AS acronym,
       sum(if(sq_candidato = '-3', 0, n))::BIGINT AS candidate_votes,
       sum(if(sq_candidato = '-3', n, 0))::BIGINT AS list_votes,
       100 * sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY {_PLACE_CONTEST_KEY}), 0) AS share
FROM valid GROUP BY {_PLACE_CONTEST_KEY}, party
"""

TURNOUT_BY_PLACE = f"""
WITH reported AS (
    SELECT {SECTION_KEY}, arg_min(place_key, line_no) AS place_key, coalesce(sum(qt_votos), 0) AS n
    FROM (SELECT *, {sql.PLACE_KEY} AS place_key FROM votes)
    WHERE ds_cargo = 'Prefeito' AND place_key IS NOT NULL GROUP BY {SECTION_KEY}),
rolls AS (SELECT {SECTION_KEY}, max(qt_eleitores) AS voters FROM section_rolls GROUP BY ALL)
SELECT cd_municipio, place_key, count(*) AS sections, sum(voters)::BIGINT AS electorate,
       sum(n)::BIGINT AS ballots, 100 * sum(n) / sum(voters) AS turnout
FROM reported JOIN rolls USING ({SECTION_KEY}) WHERE voters > 0 GROUP BY ALL
"""

RUNOFF_SWING_BY_PLACE = f"""
WITH {_BOTH_ROUNDS_CTES},
finalists AS (SELECT DISTINCT cd_municipio, nr_votavel AS finalist FROM runoff),
shares AS (
    SELECT cd_municipio, place_key, finalist, later,
           100 * sum(if(nr_votavel = finalist, qt_votos, 0)) / sum(qt_votos) AS share
    FROM (SELECT *, false AS later FROM first_vote UNION ALL SELECT *, true FROM runoff)
    JOIN finalists USING (cd_municipio) GROUP BY ALL)
SELECT cd_municipio, place_key, finalist AS nr_votavel, a.share AS first_share,
       b.share AS runoff_share, b.share - a.share AS swing
FROM shares a JOIN shares b USING (cd_municipio, place_key, finalist) WHERE b.later AND NOT a.later
"""

SPLIT_TICKET_BY_PLACE = f"""
WITH {scoring("scoring")},
parties AS (
    SELECT cd_municipio, place_key, party, sum(if(ds_cargo = 'Prefeito', qt_votos, 0)) AS mayor,
           sum(if(ds_cargo = 'Vereador', qt_votos, 0)) AS council
    FROM scoring GROUP BY ALL),
totals AS (
    SELECT cd_municipio, place_key, sum(mayor)::BIGINT AS mayor_votes,
           sum(council)::BIGINT AS council_votes
    FROM parties GROUP BY ALL HAVING mayor_votes > 0 AND council_votes > 0)
SELECT cd_municipio, place_key, mayor_votes, council_votes,
       50 * sum(abs(mayor * council_votes - council * mayor_votes))
       / (mayor_votes * council_votes) AS split_share,
       first(party ORDER BY mayor * council_votes - council * mayor_votes DESC, party) AS top_party
FROM parties JOIN totals USING (cd_municipio, place_key) GROUP BY 1, 2, 3, 4
"""

CANDIDATE_STRONGHOLDS = f"""
WITH {_SHARES_CTES}
SELECT {_CANDIDACY_KEY}, row_number() OVER (
           PARTITION BY {_CANDIDACY_KEY} ORDER BY share DESC, votes DESC, place_key)::INT AS position,
       place_key, votes, share, share / overall AS lift
FROM shares QUALIFY position <= 10
"""

CANDIDATE_CONCENTRATION = f"""
WITH {_SHARES_CTES},
running AS (
    SELECT *, sum(votes) OVER candidacy AS total,
           sum(votes) OVER (candidacy ORDER BY votes DESC, place_key) - votes AS ahead
    FROM shares WINDOW candidacy AS (PARTITION BY {_CANDIDACY_KEY}))
SELECT {_CANDIDACY_KEY}, count(*) AS places, sum(votes)::BIGINT AS total_votes,
       pow(sum(votes), 2) / sum(votes * votes) AS effective_places,
       sum(votes / total * share / 100) AS dominance,
       count(*) FILTER (2 * ahead < total) AS places_for_half
FROM running GROUP BY ALL
"""

HEAVILY_VOTED_CANDIDATES = f"""
WITH {scoring("council", office="Vereador")}
SELECT cd_municipio, sq_candidato, sum(qt_votos)::BIGINT AS votes,
       sum(sum(qt_votos)) OVER (PARTITION BY cd_municipio)::BIGINT AS municipality_votes
FROM council WHERE {IS_CANDIDATE} GROUP BY 1, 2 QUALIFY 50 * votes >= municipality_votes
"""

CANDIDATE_RIVALS = f"""
WITH {scoring("council", office="Vereador")},
vectors AS (
    SELECT cd_municipio, sq_candidato, place_key, sum(qt_votos) AS n,
           sqrt(sum(pow(sum(qt_votos), 2)) OVER (PARTITION BY cd_municipio, sq_candidato)) AS norm
    FROM council WHERE {IS_CANDIDATE} AND place_key IS NOT NULL GROUP BY 1, 2, 3),
pairs AS (
    SELECT cd_municipio, a.sq_candidato, b.sq_candidato AS rival, count(*) AS shared_places,
           sum(a.n * b.n) / max(a.norm * b.norm) AS similarity
    FROM vectors a JOIN vectors b USING (cd_municipio, place_key)
    WHERE a.sq_candidato <> b.sq_candidato GROUP BY ALL)
SELECT cd_municipio, sq_candidato, row_number() OVER (PARTITION BY cd_municipio, sq_candidato
           ORDER BY round(similarity, 9) DESC, rival)::INT AS position,
       rival, shared_places, similarity
FROM pairs QUALIFY position <= 5
"""

BALLOT_TOTALS_ROLLUP = f"""
SELECT *, 100 * (blank_votes + spoiled_votes)
          / nullif(valid_votes + blank_votes + spoiled_votes, 0) AS lost_share
FROM (SELECT CASE WHEN grouping(sg_uf) THEN 'nation' WHEN grouping(cd_municipio) THEN 'state'
                  WHEN grouping(nr_zona) THEN 'municipality' ELSE 'zone' END AS level,
             ds_cargo, sg_uf, cd_municipio, nr_zona,
             coalesce(sum(qt_votos) FILTER ({sql.IS_VALID}), 0)::BIGINT AS valid_votes,
             coalesce(sum(qt_votos) FILTER (nr_votavel = '95'), 0)::BIGINT AS blank_votes,
             coalesce(sum(qt_votos) FILTER (nr_votavel = '96'), 0)::BIGINT AS spoiled_votes,
             coalesce(sum(qt_votos) FILTER (nr_votavel IS NULL), 0)::BIGINT AS unknown_votes
      FROM votes GROUP BY ds_cargo, ROLLUP (sg_uf, cd_municipio, nr_zona))
"""

MAYORAL_OUTCOMES = f"""
WITH {_BOTH_ROUNDS_CTES},
races AS (
    SELECT cd_municipio, list(nr_votavel ORDER BY n DESC, nr_votavel) AS top, max(n) AS most,
           sum(n) AS total
    FROM (SELECT cd_municipio, nr_votavel, sum(qt_votos) AS n FROM first_vote GROUP BY ALL)
    GROUP BY ALL),
decided AS (
    SELECT races.*, sum(CASE nr_votavel WHEN top[1] THEN qt_votos WHEN top[2] THEN -qt_votos END)
                    AS ahead
    FROM races LEFT JOIN runoff USING (cd_municipio) GROUP BY ALL)
SELECT cd_municipio, top[1] AS leader, top[2] AS runner_up, 100 * most / total AS leader_share,
       CASE WHEN 2 * most > total THEN 'first_round' WHEN ahead <> 0 THEN 'runoff' ELSE 'open' END
       AS outcome,
       CASE WHEN 2 * most > total OR ahead > 0 THEN top[1] WHEN ahead < 0 THEN top[2] END AS winner
FROM decided
"""

COUNCIL_SEAT_ALLOCATION = f"""
WITH {scoring("council", office="Vereador")},
parties AS (
    SELECT cd_municipio, party, sum(n)::BIGINT AS votes,
           list(sq_candidato ORDER BY n DESC, sq_candidato) FILTER ({IS_CANDIDATE}) AS slate
    FROM (SELECT cd_municipio, party, sq_candidato, sum(qt_votos) AS n FROM council GROUP BY ALL)
    GROUP BY ALL),
claims AS (
    SELECT *, row_number() OVER (
        PARTITION BY cd_municipio ORDER BY votes / divisor DESC, votes DESC, party) AS turn
    FROM (SELECT parties.*, council_seats, unnest(generate_series(1, council_seats)) AS divisor
          FROM parties JOIN municipalities USING (cd_municipio)))
SELECT cd_municipio, party, votes, seats, coalesce(slate, [])[:seats] AS elected
FROM (SELECT cd_municipio, party, votes, slate, count(*) FILTER (turn <= council_seats)::INT AS seats
      FROM claims GROUP BY ALL)
"""

SHARE_LEGEND_CLASSES = f"""
WITH {_SHARES_CTES}
SELECT {_CANDIDACY_KEY}, band::INT AS band, count(*) AS places, min(share) AS min_share,
       max(share) AS max_share
FROM (SELECT *, 1 + 5 * (rank() OVER (candidacy ORDER BY share) - 1) // count(*) OVER candidacy
                AS band
      FROM shares WINDOW candidacy AS (PARTITION BY {_CANDIDACY_KEY}))
GROUP BY ALL
"""

# Share of blank and spoiled votes per polling place, which ``natural_breaks_legend`` bins.
LOST_SHARES = f"""
SELECT cd_municipio, {sql.PLACE_KEY} AS place_key,
       100 * sum(if({sql.IS_VALID}, 0, qt_votos)) / sum(qt_votos) AS lost_share
FROM votes WHERE qt_votos > 0 AND {all_not_null("cd_municipio, place_key, nr_votavel")} GROUP BY ALL
"""
