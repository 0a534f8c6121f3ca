WITH ep AS (
  SELECT DISTINCT episode_id, service, admitted_on, commune_id FROM episodes
  WHERE admitted_on >= DATE '2023-01-01' AND admitted_on < DATE '2024-01-01'),
firsts AS (
  SELECT ep.episode_id, ep.service, ep.admitted_on, ep.commune_id,
         (SELECT min(c.contact_on) FROM contacts c
          WHERE c.episode_id = ep.episode_id AND c.service = ep.service AND c.contact_on >= ep.admitted_on)
           AS first_contact
  FROM ep),
days AS (
  SELECT coalesce(t.region, 'Sin información') AS region, f.service,
         CAST(f.first_contact - f.admitted_on AS BIGINT) AS days
  FROM firsts f LEFT JOIN territories t ON t.commune_id = f.commune_id)
SELECT region, service, count(*) AS episodes, count(days) AS with_contact,
       CAST(quantile_disc(days, 0.5) AS BIGINT) AS median_days
FROM days GROUP BY region, service
