-- uses: request_items
WITH items AS (SELECT * FROM request_items WHERE NOT bad_escape),
texts AS (SELECT raw_name AS raw FROM items UNION SELECT raw_value FROM items),
-- A text with invalid bytes is cut into single characters, whole or broken off, and decoded piece by piece.
decoded AS (
    SELECT raw, coalesce(try(url_decode(replace(raw, '+', ' '))), (
        SELECT string_agg(coalesce(try(url_decode(piece)), chr(65533)), '' ORDER BY piece_no)
        FROM unnest(regexp_extract_all(
            replace(raw, '+', ' '),
            '(?is)%(C[2-9A-F]|D.)%[89AB].|(%E0%[AB].|%E[1-9A-F]%[89AB].)(%[89AB].)?'
            || '|(%F0%[9AB].|%F[1-3]%[89AB].|%F4%8.)(%[89AB].){0,2}|%..|.'
        )) WITH ORDINALITY AS pieces(piece, piece_no)
        WHERE try(url_decode(raw)) IS NULL
    )) AS plain
    FROM texts
)
SELECT line_id, n.plain AS param_name, arg_max(v.plain, item_no) AS param_value
FROM items JOIN decoded n ON n.raw = raw_name JOIN decoded v ON v.raw = raw_value
GROUP BY ALL
