SELECT *,
       CASE WHEN service IS NULL OR service NOT IN ('SSR', 'SIC', 'CCP') THEN 'bad_service'
            WHEN admitted_on IS NULL OR admitted_on < DATE '2000-01-01' OR admitted_on >= DATE '2026-01-01'
              THEN 'bad_admitted_on'
            WHEN closed_on < admitted_on THEN 'closed_before_admitted' END AS issue
FROM (SELECT DISTINCT * FROM episodes)
