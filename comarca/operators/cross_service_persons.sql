WITH p AS (SELECT person_id, string_agg(DISTINCT service, '+' ORDER BY service) AS services
           FROM episodes GROUP BY person_id)
SELECT services, count(*) AS persons FROM p GROUP BY services
