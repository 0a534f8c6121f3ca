WITH clean AS (
    SELECT DISTINCT person_id, episode_id, service, admitted_on, coalesce(closed_on, DATE '9999-12-31') AS end_on FROM episodes
    WHERE service IN ('SSR', 'SIC', 'CCP') AND admitted_on >= DATE '2000-01-01' AND admitted_on < DATE '2026-01-01'
      AND (closed_on IS NULL OR closed_on >= admitted_on)),
starts AS (  -- first days that no earlier episode of the person reaches
    SELECT DISTINCT person_id, admitted_on AS started_on FROM clean c
    WHERE NOT EXISTS (SELECT 1 FROM clean p WHERE p.person_id = c.person_id AND p.admitted_on < c.admitted_on
                      AND p.end_on >= c.admitted_on)),
placed AS (
    SELECT c.*, (SELECT max(s.started_on) FROM starts s WHERE s.person_id = c.person_id AND s.started_on <= c.admitted_on) AS started_on
    FROM clean c)
SELECT person_id, started_on, nullif(max(end_on), DATE '9999-12-31') AS ended_on,
       count(DISTINCT episode_id) AS episodes, list_sort(list(DISTINCT service)) AS services
FROM placed GROUP BY person_id, started_on
