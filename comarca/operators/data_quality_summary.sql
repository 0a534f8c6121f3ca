WITH e AS (SELECT DISTINCT * FROM episodes),
c AS (SELECT DISTINCT * FROM contacts),
ei AS (
  SELECT CASE WHEN service IS NULL OR service NOT IN ('SSR', 'SIC', 'CCP') THEN 'bad_service'
              WHEN admitted_on IS NULL OR admitted_on < DATE '2000-01-01' OR admitted_on >= DATE '2026-01-01'
                THEN 'bad_admitted_on'
              WHEN closed_on < admitted_on THEN 'closed_before_admitted'
              ELSE 'ok' END AS issue
  FROM e),
ci AS (
  SELECT CASE WHEN service IS NULL OR service NOT IN ('SSR', 'SIC', 'CCP') THEN 'bad_service'
              WHEN service IN ('SSR', 'CCP') AND (case_id IS NULL OR episode_id IS NULL) THEN 'missing_case'
              WHEN CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) < contact_on THEN 'recorded_before_contact'
              ELSE 'ok' END AS issue
  FROM c)
SELECT 'episodes' AS table_name, issue, count(*) AS rows FROM ei GROUP BY issue
UNION ALL
SELECT 'contacts', issue, count(*) FROM ci GROUP BY issue
