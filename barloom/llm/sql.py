"""DuckDB SQL reference implementations of the quality rules and the unigram baseline over the ``documents`` table."""

RULE_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row_id, unnest([struct_pack(place, spelled := array_to_string(words[place:place + 7], ' '))
                           FOR place IN range(1, len(words) - 6)], recursive := true)
    FROM texts
), repeated AS (
    SELECT row_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, spelled) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + step) AS n_repeat_words
    FROM repeated, range(8) AS steps(step) GROUP BY row_id
), measured AS (
    SELECT doc_id, text, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([place FOR place IN range(1, len(words)) IF words[place] = words[place + 1]]) AS n_echoes,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (row_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 4 * n_symbols <= n_words AND n_capitals <= 2 * n_words AND 2 * n_dup_lines <= len(lines)
           AND 100 * n_echoes <= 30 * n_words AND word_chars BETWEEN 2 * n_words AND 20 * n_words
           AND regexp_matches(text, '\p{L}') AS kept
FROM measured
"""

# This query also requires a boolean held_out column in the table, since DuckDB has no CRC-32 function.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT row_id, doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        SELECT row_number() OVER () AS row_id, doc_id, held_out,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out AND doc_id IS NOT NULL GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_id, doc_id, held_out, n
"""
