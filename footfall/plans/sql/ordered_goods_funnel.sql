-- uses: attach_category
WITH journeys AS (
    SELECT category_id, min(access_time) FILTER (en = 'e_pv') AS viewed_ms,
           list(access_time) FILTER (en = 'e_ad') AS cart_times, list(access_time) FILTER (en = 'e_ord') AS order_times,
           list(access_time) FILTER (en = 'e_pay') AS pay_times
    FROM attach_category WHERE sid IS NOT NULL GROUP BY category_id, sid, gid
),
carted AS (SELECT *, list_min([t FOR t IN cart_times IF t >= viewed_ms]) AS carted_ms FROM journeys),
ordered AS (SELECT *, list_min([t FOR t IN order_times IF t >= carted_ms]) AS ordered_ms FROM carted),
paid AS (SELECT *, list_min([t FOR t IN pay_times IF t >= ordered_ms]) AS paid_ms FROM ordered)
SELECT category_id, count(*) AS viewed, count(carted_ms) AS carted, count(ordered_ms) AS ordered, count(paid_ms) AS paid
FROM paid WHERE viewed_ms IS NOT NULL GROUP BY category_id
