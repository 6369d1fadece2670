"""DuckDB reference implementations of the corpus queries expressible in SQL, used by tests to verify results."""

from tallymap.llm.quality import STOP_WORDS

_STOP_WORDS = sorted(
    {
        variant
        for word in STOP_WORDS
        for variant in (word, word.capitalize(), word.upper())
    }
)

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, position, array_to_string(words[position:position + 7], ' ') AS phrase
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS position FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(position, position + 8)) AS covered FROM windows) GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) AS n_lines, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦][\x20\x09-\x0D]')) AS bullets,
           count(*) FILTER (regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')) AS ellipses
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, len(regexp_extract_all(text, '!')) AS exclamations,
           len(list_filter(words, lambda word: word IN {tuple(_STOP_WORDS)})) AS stop_words, n_lines, bullets, ellipses
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
), judged AS (
    SELECT *, list_filter([
        CASE WHEN n_words < 20 THEN 'n_words' END,
        CASE WHEN 100 * n_repeat_words > 30 * n_words THEN 'repeat_word_ratio' END,
        CASE WHEN word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 12 THEN 'mean_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols_per_word' END,
        CASE WHEN 20 * stop_words < greatest(n_words, 1) THEN 'stop_word_ratio' END,
        CASE WHEN 10 * exclamations > 3 * n_words THEN 'exclamations_per_word' END,
        CASE WHEN 10 * n_dup_lines > 3 * n_lines THEN 'duplicate_line_ratio' END,
        CASE WHEN 10 * bullets > 9 * n_lines THEN 'bullet_line_ratio' END,
        CASE WHEN 10 * ellipses > 3 * n_lines THEN 'ellipsis_line_ratio' END
    ], lambda name: name IS NOT NULL) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, len(failed_rules) = 0 AS kept, failed_rules
FROM judged
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 20 AND count(DISTINCT doc_id) OVER same_key >= 3
              AND doc_id < max(doc_id) OVER same_key AS dropped
    FROM keyed WINDOW same_key AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), frequent AS (
    SELECT lang, words[start:start + length - 1] AS gram, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM pieces), range(1, 5) lengths(length)
    WHERE start + length - 1 <= len(words) GROUP BY ALL HAVING f >= 30
), weakest AS (
    SELECT c.lang, c.gram, c.f AS a, head.f AS l, tail.f AS r,
           (2000000 * c.f::HUGEINT // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(gram))) AS k FROM frequent) c
    JOIN frequent head ON head.lang = c.lang AND head.gram = c.gram[:k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.gram = c.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.gram ORDER BY score, k) = 1
), inside AS (
    SELECT lang, frequent.gram[start:stop] AS gram, max(f) AS longer
    FROM frequent, range(1, 4) starts(start), range(2, 5) stops(stop)
    WHERE start < stop AND stop <= len(frequent.gram) AND stop - start + 1 < len(frequent.gram) GROUP BY 1, 2
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(gram, ' ')) AS rank,
       array_to_string(gram, ' ') AS phrase, a, l, r, n, score
FROM weakest LEFT JOIN inside USING (lang, gram) JOIN totals USING (lang)
WHERE 100 * coalesce(longer, 0) < 80 * a QUALIFY rank <= 2000
"""
