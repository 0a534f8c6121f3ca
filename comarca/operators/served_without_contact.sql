WITH s AS (
  SELECT e.episode_id, e.service, e.person_id, coalesce(t.region, 'Sin información') AS region
  FROM episodes e LEFT JOIN territories t ON t.commune_id = e.commune_id
  WHERE e.admitted_on < DATE '2024-01-01'
    AND (e.admitted_on >= DATE '2023-01-01' OR e.closed_on IS NULL OR e.closed_on >= DATE '2023-01-01')),
touched AS (SELECT DISTINCT episode_id, service FROM contacts
            WHERE contact_on >= DATE '2023-01-01' AND contact_on < DATE '2024-01-01'),
p AS (
  SELECT s.region, s.service, s.person_id, bool_or(t.episode_id IS NOT NULL) AS any_contact
  FROM s LEFT JOIN touched t ON t.episode_id = s.episode_id AND t.service = s.service
  GROUP BY ALL)
SELECT region, service, count(*) AS served, count(*) FILTER (WHERE NOT any_contact) AS without_contact
FROM p GROUP BY region, service
