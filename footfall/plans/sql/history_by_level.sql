-- uses: history
SELECT * REPLACE (place[1] AS province, place[2] AS city)
FROM (SELECT *, unnest(list_distinct([['all', 'all'], [province, 'all'], [province, city]])) AS place FROM history)
