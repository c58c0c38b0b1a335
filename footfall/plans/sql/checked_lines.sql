-- uses: split_lines, request_items, expand_request_params
WITH maps AS (
    SELECT line_id, map_from_entries(list((param_name, param_value))) AS p FROM expand_request_params GROUP BY line_id
)
SELECT * REPLACE (
    CASE
        WHEN reject_reason IS NOT NULL THEN reject_reason
        WHEN line_id IN (SELECT line_id FROM request_items WHERE bad_escape) THEN 'bad_escape'
        WHEN coalesce(p['uid'], p['uuid']) IS NULL THEN 'no_uid'
        WHEN p['en'] IS NULL THEN 'no_en'
    END AS reject_reason
)
FROM split_lines LEFT JOIN maps USING (line_id)
