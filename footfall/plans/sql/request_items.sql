-- uses: split_lines
WITH requests AS (
    SELECT DISTINCT line_id, string_split(rtrim(request, '?'), '?') AS pieces FROM split_lines
    WHERE reject_reason IS NULL
),
items AS (
    SELECT line_id, unnest(string_split(pieces[2], '&')) AS item,
           generate_subscripts(string_split(pieces[2], '&'), 1) AS item_no
    FROM requests WHERE len(pieces) = 2
)
SELECT line_id, item_no, split_part(item, '=', 1) AS raw_name, split_part(item, '=', 2) AS raw_value,
       bool_or(contains(regexp_replace(item, '%[0-9A-Fa-f]{2}', '_', 'g'), '%'))
           OVER (PARTITION BY line_id) AS bad_escape
FROM items WHERE len(string_split(rtrim(item, '='), '=')) = 2
