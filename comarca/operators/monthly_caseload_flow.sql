-- Episodes opened, closed and open at month end per region, service and month, 2018-01 to 2024-12.
WITH e AS (
    SELECT DISTINCT coalesce(t.region, 'Sin información') AS region, e.service, e.episode_id,
           e.admitted_on, e.closed_on
    FROM episodes e LEFT JOIN territories t ON t.commune_id = e.commune_id
    WHERE e.service IN ('SSR', 'SIC', 'CCP')
),
regions AS (SELECT region FROM territories UNION SELECT 'Sin información'),
months AS (
    SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
grid AS (
    SELECT r.region, s.service, m.month
    FROM regions r CROSS JOIN (VALUES ('SSR'), ('SIC'), ('CCP')) s(service) CROSS JOIN months m
),
opened AS (
    SELECT region, service, CAST(date_trunc('month', admitted_on) AS DATE) AS month,
           count(DISTINCT episode_id) AS n
    FROM e GROUP BY ALL
),
closed AS (
    SELECT region, service, CAST(date_trunc('month', closed_on) AS DATE) AS month,
           count(DISTINCT episode_id) AS n
    FROM e WHERE closed_on >= admitted_on GROUP BY ALL
),
open_end AS (
    SELECT g.region, g.service, g.month, count(DISTINCT e.episode_id) AS n
    FROM grid g JOIN e ON e.region = g.region AND e.service = g.service
     AND e.admitted_on <= last_day(g.month)
     AND (e.closed_on IS NULL OR e.closed_on > last_day(g.month))
    GROUP BY ALL
)
SELECT g.region, g.service, g.month,
       coalesce(o.n, 0) AS opened, coalesce(c.n, 0) AS closed, coalesce(x.n, 0) AS open_at_end
FROM grid g
LEFT JOIN opened o USING (region, service, month)
LEFT JOIN closed c USING (region, service, month)
LEFT JOIN open_end x USING (region, service, month)
