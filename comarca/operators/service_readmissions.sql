-- Admissions in 2023 per region and service, and those within 365 days after the person closed
-- another episode of the same service.
WITH e AS (
    SELECT DISTINCT episode_id, person_id, service, commune_id, admitted_on, closed_on
    FROM episodes WHERE service IN ('SSR', 'SIC', 'CCP')
),
a AS (
    SELECT a.*, EXISTS (
        SELECT 1 FROM e p
        WHERE p.person_id = a.person_id AND p.service = a.service
          AND p.closed_on >= p.admitted_on
          AND p.closed_on < a.admitted_on AND p.closed_on >= a.admitted_on - 365
    ) AS readmitted
    FROM e a
    WHERE a.admitted_on >= DATE '2023-01-01' AND a.admitted_on < DATE '2024-01-01'
)
SELECT coalesce(t.region, 'Sin información') AS region, a.service,
       count(DISTINCT a.episode_id) AS admissions,
       count(DISTINCT a.episode_id) FILTER (WHERE readmitted) AS readmissions,
       count(DISTINCT a.person_id) FILTER (WHERE readmitted) AS people_readmitted
FROM a LEFT JOIN territories t ON t.commune_id = a.commune_id
GROUP BY ALL
