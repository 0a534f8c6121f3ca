WITH months AS (
  SELECT CAST(m AS DATE) AS month FROM range(DATE '2018-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
e AS (SELECT * FROM episodes WHERE service IN ('SSR', 'SIC', 'CCP')),
facts AS (
  SELECT e.commune_id, e.service, 'admitted' AS indicator, '*' AS tag, e.person_id AS unit, m.month
  FROM e JOIN months m ON e.admitted_on >= m.month AND e.admitted_on < m.month + INTERVAL 1 MONTH
  UNION ALL
  SELECT e.commune_id, e.service, 'served', '*', e.person_id, m.month
  FROM e JOIN months m ON e.admitted_on < m.month + INTERVAL 1 MONTH
   AND (e.admitted_on >= m.month OR e.closed_on IS NULL OR e.closed_on >= m.month)
  UNION ALL
  SELECT commune_id, service, 'attentions', service,
         CASE WHEN service = 'CCP' THEN case_id ELSE contact_id END, CAST(date_trunc('month', contact_on) AS DATE)
  FROM contacts
  WHERE service IN ('SSR', 'SIC', 'CCP') AND contact_on >= DATE '2018-01-01' AND contact_on < DATE '2025-01-01'),
located AS (SELECT coalesce(t.region, 'Sin información') AS region, f.* FROM facts f
            LEFT JOIN territories t ON t.commune_id = f.commune_id),
counts AS (
  SELECT region, service, month,
         count(DISTINCT unit) FILTER (WHERE indicator = 'admitted') AS admitted,
         count(DISTINCT unit) FILTER (WHERE indicator = 'served') AS served,
         count(DISTINCT unit) FILTER (WHERE indicator = 'attentions') AS attentions
  FROM located GROUP BY region, service, month),
grid AS (
  SELECT r.region, s.service, m.month
  FROM (SELECT DISTINCT region FROM territories UNION SELECT 'Sin información') r
  CROSS JOIN (VALUES ('SSR'), ('SIC'), ('CCP')) s(service) CROSS JOIN months m)
SELECT g.region, g.service, g.month, coalesce(c.admitted, 0) AS admitted,
       coalesce(c.served, 0) AS served, coalesce(c.attentions, 0) AS attentions
FROM grid g LEFT JOIN counts c USING (region, service, month)
