-- uses: flow_facts
SELECT f.* REPLACE (coalesce(p.created, f.created) AS created)
FROM flow_facts f LEFT JOIN prior_location_flow p USING (date_id, location_id)
UNION ALL SELECT * FROM prior_location_flow ANTI JOIN flow_facts USING (date_id, location_id)
