WITH clean AS (
    SELECT DISTINCT episode_id, service, admitted_on, closed_on FROM episodes
    WHERE service IN ('SSR', 'SIC', 'CCP') AND admitted_on >= DATE '2000-01-01' AND admitted_on < DATE '2026-01-01'
      AND (closed_on IS NULL OR closed_on >= admitted_on) AND admitted_on <= DATE '2024-01-01'),
durations AS (
    SELECT service, coalesce(closed_on <= DATE '2024-01-01', false) AS is_closed,
           date_diff('day', admitted_on, CASE WHEN closed_on <= DATE '2024-01-01' THEN closed_on ELSE DATE '2024-01-01' END) AS days
    FROM clean),
steps AS (
    SELECT c.service, c.days, count(*) FILTER (is_closed) AS closed,
           (SELECT count(*) FROM durations d WHERE d.service = c.service AND d.days >= c.days) AS at_risk
    FROM durations c GROUP BY c.service, c.days HAVING count(*) FILTER (is_closed) > 0)
SELECT service, days, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY service ORDER BY days) AS still_open
FROM steps
