WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed_words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
),
windows AS (
    SELECT row_id, place, list(word) OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS five
    FROM placed_words
),
repeated_places AS (
    SELECT row_id, unnest(range(place, place + 5)) AS place
    FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY row_id, five) > 1)
),
repeats AS (SELECT row_id, count(DISTINCT place) AS repeated FROM repeated_places GROUP BY row_id),
normal_lines AS (
    SELECT row_id, source, body,
           regexp_replace(lower(unnest(lines)), '[^\p{L}\p{N}]', '', 'g') AS line, host_documents
    FROM (SELECT *, count(DISTINCT body) OVER (PARTITION BY source) AS host_documents FROM docs)
),
judged_lines AS (
    SELECT row_id, length(line) AS chars,
           count(DISTINCT body) OVER (PARTITION BY source, line)
               > greatest(5, 0.001 * host_documents) AS removed
    FROM normal_lines
    WHERE line <> ''
),
losses AS (
    SELECT row_id, count_if(removed) AS removed_lines,
           2 * sum(chars) FILTER (removed) > sum(chars) AS depleted
    FROM judged_lines
    GROUP BY row_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND depleted IS NOT TRUE AS kept,
       coalesce(removed_lines, 0)::BIGINT AS n_removed_lines
FROM docs
LEFT JOIN repeats USING (row_id)
LEFT JOIN losses USING (row_id)
