SELECT commune_id, count(DISTINCT contact_id) AS sessions
FROM contacts
WHERE service = 'SSR' AND contact_on >= DATE '2023-01-01' AND contact_on < DATE '2024-01-01'
GROUP BY commune_id
