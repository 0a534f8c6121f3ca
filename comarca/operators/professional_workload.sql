SELECT professional_id, CAST(date_trunc('month', contact_on) AS DATE) AS month,
       count(DISTINCT (service, contact_id)) AS contacts, count(DISTINCT episode_id) AS episodes,
       count(DISTINCT service) AS services
FROM contacts GROUP BY ALL
