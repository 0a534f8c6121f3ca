-- Gaps in days between consecutive contact days of an episode in 2023, per region and service.
WITH d AS (
    SELECT episode_id, service, contact_on, min(commune_id) AS commune_id
    FROM contacts
    WHERE episode_id IS NOT NULL AND service IN ('SSR', 'SIC', 'CCP')
      AND contact_on >= DATE '2023-01-01' AND contact_on < DATE '2024-01-01'
    GROUP BY ALL
),
g AS (
    SELECT *, date_diff('day', lag(contact_on) OVER (PARTITION BY episode_id, service ORDER BY contact_on),
                        contact_on) AS gap
    FROM d
),
r AS (
    SELECT coalesce(t.region, 'Sin información') AS region, g.service, g.episode_id, g.gap,
           row_number() OVER (PARTITION BY coalesce(t.region, 'Sin información'), g.service ORDER BY g.gap) AS rn,
           count(*) OVER (PARTITION BY coalesce(t.region, 'Sin información'), g.service) AS n
    FROM g LEFT JOIN territories t ON t.commune_id = g.commune_id
    WHERE g.gap IS NOT NULL
)
SELECT region, service, count(DISTINCT episode_id) AS episodes, count(*) AS gaps,
       min(gap) FILTER (WHERE rn = (n + 1) // 2) AS median_gap_days,
       min(gap) FILTER (WHERE rn = (9 * n + 9) // 10) AS p90_gap_days,
       max(gap) AS max_gap_days
FROM r GROUP BY ALL
