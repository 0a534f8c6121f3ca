SELECT coalesce(t.region, 'Sin información') AS region, e.service,
       count(DISTINCT e.person_id) AS open_people, count(DISTINCT e.case_id) AS open_cases,
       count(DISTINCT e.episode_id) AS open_episodes
FROM episodes e LEFT JOIN territories t ON t.commune_id = e.commune_id
WHERE e.admitted_on <= DATE '2024-01-01' AND (e.closed_on IS NULL OR e.closed_on > DATE '2024-01-01')
GROUP BY ALL
