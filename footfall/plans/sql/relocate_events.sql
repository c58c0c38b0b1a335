-- uses: address_places
SELECT access_time, uid, en, ip, e.country AS old_country, e.province AS old_province, e.city AS old_city,
       p.country, p.province, p.city
FROM event_log e JOIN address_places p USING (ip)
WHERE e.country <> p.country OR e.province <> p.province OR e.city <> p.city
