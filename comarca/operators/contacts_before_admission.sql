WITH adm AS (SELECT episode_id, min(admitted_on) AS admitted_on FROM episodes GROUP BY episode_id),
c AS (SELECT DISTINCT * FROM contacts WHERE episode_id IS NOT NULL),
m AS (SELECT c.service, c.contact_on, a.admitted_on FROM c JOIN adm a USING (episode_id))
SELECT service, count(*) AS contacts,
       count(*) FILTER (WHERE contact_on < admitted_on) AS before_admission,
       CAST(max(admitted_on - contact_on) FILTER (WHERE contact_on < admitted_on) AS BIGINT) AS max_days_before
FROM m GROUP BY service
