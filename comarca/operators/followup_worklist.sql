WITH opened AS (
    SELECT DISTINCT e.episode_id, e.service, coalesce(t.region, 'Sin información') AS region, e.admitted_on
    FROM episodes e LEFT JOIN territories t USING (commune_id)
    WHERE e.admitted_on <= DATE '2024-01-01' AND (e.closed_on IS NULL OR e.closed_on > DATE '2024-01-01')),
made AS (
    SELECT episode_id, service, contact_on, professional_id,
           max(contact_on) OVER (PARTITION BY episode_id, service) AS last_contact
    FROM contacts WHERE contact_on <= DATE '2024-01-01' AND episode_id IS NOT NULL),
latest AS (
    SELECT episode_id, service, last_contact, list_sort(list(DISTINCT professional_id)) AS professionals
    FROM made WHERE contact_on = last_contact GROUP BY ALL)
SELECT o.episode_id, o.service, o.region, o.admitted_on, l.last_contact, coalesce(l.professionals, []) AS professionals,
       date_diff('day', greatest(o.admitted_on, coalesce(l.last_contact, o.admitted_on)), DATE '2024-01-01') AS silent_days
FROM opened o LEFT JOIN latest l USING (episode_id, service)
