WITH d AS (
  SELECT DISTINCT service, episode_id, admitted_on, closed_on FROM episodes
  WHERE closed_on >= admitted_on AND admitted_on >= DATE '2023-01-01' AND admitted_on < DATE '2024-01-01')
SELECT service, count(*) AS closed, avg(closed_on - admitted_on) AS mean_days,
       CAST(min(closed_on - admitted_on) AS BIGINT) AS min_days,
       CAST(max(closed_on - admitted_on) AS BIGINT) AS max_days
FROM d GROUP BY service
