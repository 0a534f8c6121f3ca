SELECT *,
       CASE WHEN service IS NULL OR service NOT IN ('SSR', 'SIC', 'CCP') THEN 'bad_service'
            WHEN service IN ('SSR', 'CCP') AND (case_id IS NULL OR episode_id IS NULL) THEN 'missing_case'
            WHEN CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) < contact_on THEN 'recorded_before_contact'
       END AS issue
FROM (SELECT DISTINCT * FROM contacts)
