WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^ \t-\r]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM documents
), runs AS (
    SELECT doc_id, unnest([{start: i, run: words[i:i + 2]} FOR i IN range(1, len(words) - 1)]) AS found FROM split
), repeated AS (
    SELECT doc_id, found.start FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, found.run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
