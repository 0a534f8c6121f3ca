WITH e AS (
  SELECT count(*) AS copies FROM episodes
  GROUP BY episode_id, person_id, case_id, service, commune_id, admitted_on, closed_on, referral, loaded_at),
c AS (
  SELECT count(*) AS copies FROM contacts
  GROUP BY contact_id, service, case_id, commune_id, episode_id, professional_id, contact_on, channel,
           recorded_at)
SELECT 'episodes' AS table_name, CAST(sum(copies) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies,
       count(*) FILTER (WHERE copies > 1) AS repeated_rows, CAST(max(copies) AS BIGINT) AS max_copies
FROM e
UNION ALL
SELECT 'contacts', CAST(sum(copies) AS BIGINT), count(*), CAST(sum(copies) - count(*) AS BIGINT),
       count(*) FILTER (WHERE copies > 1), CAST(max(copies) AS BIGINT)
FROM c
