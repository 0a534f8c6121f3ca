WITH p AS (SELECT service, person_id, count(DISTINCT case_id) AS cases FROM episodes GROUP BY ALL)
SELECT service, count(*) AS persons, count(*) FILTER (WHERE cases >= 2) AS repeat_persons,
       max(cases) AS max_cases
FROM p GROUP BY service
