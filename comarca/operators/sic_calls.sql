SELECT commune_id, count(DISTINCT contact_id) AS calls
FROM contacts
WHERE service = 'SIC' AND contact_on >= DATE '2023-01-01' AND contact_on < DATE '2024-01-01'
GROUP BY commune_id
