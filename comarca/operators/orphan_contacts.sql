WITH c AS (SELECT DISTINCT * FROM contacts),
ep AS (SELECT DISTINCT episode_id FROM episodes),
ec AS (SELECT DISTINCT episode_id, case_id FROM episodes WHERE case_id IS NOT NULL),
f AS (
  SELECT c.service, c.episode_id IS NOT NULL AS has_episode,
         c.episode_id IN (SELECT episode_id FROM ep) AS known,
         EXISTS (SELECT 1 FROM ec WHERE ec.episode_id = c.episode_id AND ec.case_id = c.case_id) AS case_ok
  FROM c)
SELECT service,
       count(*) FILTER (WHERE has_episode) AS with_episode,
       count(*) FILTER (WHERE has_episode AND NOT known) AS orphan_episode,
       count(*) FILTER (WHERE has_episode AND known AND NOT case_ok) AS case_mismatch,
       count(*) FILTER (WHERE NOT has_episode) AS no_episode
FROM f GROUP BY service
