WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), triples AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS triple
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT start + shift) AS n_repeat_words
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS shifts(shift)
    GROUP BY doc_id
), lines AS (
    SELECT *, regexp_extract_all(translate(lower(line), '123456789', '000000000'), '[^\x20\x09-\x0D]+') AS normal
    FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS number
        FROM texts
    )
    WHERE len(normal) > 0
), contents AS (
    SELECT doc_id, texts.source, count(line) - count(DISTINCT line) AS n_dup_lines,
           md5(coalesce(string_agg(array_to_string(normal, ' '), chr(10) ORDER BY number), '')) AS content
    FROM texts LEFT JOIN lines USING (doc_id)
    GROUP BY ALL
), frequent AS (
    SELECT doc_id, normal, min(doc_id) OVER same_line AS first
    FROM lines JOIN contents USING (doc_id)
    WINDOW same_line AS (PARTITION BY lines.source, normal)
    QUALIFY count(DISTINCT content) OVER same_line > 5
), removed AS (
    SELECT doc_id, sum(len(normal)) AS words, count(*) AS lines
    FROM (
        FROM frequent JOIN texts USING (doc_id) LEFT JOIN repeats USING (doc_id)
        WINDOW document AS (PARTITION BY doc_id)
        QUALIFY doc_id <> first OR len(words) < 50 OR 2 * n_repeat_words > len(words)
             OR 2 * sum(len(normal)) OVER document <= len(words)
             OR 2 * sum(len(normal)) FILTER (doc_id <> first) OVER document > len(words)
    )
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(texts.words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(removed.words, 0)::BIGINT AS n_removed_words, coalesce(removed.lines, 0) AS n_removed_lines
    FROM texts JOIN contents USING (doc_id) LEFT JOIN repeats USING (doc_id) LEFT JOIN removed USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_removed_words <= n_words AS kept,
       2 * n_removed_words > n_words AS depleted, n_removed_words, n_removed_lines
FROM measured
