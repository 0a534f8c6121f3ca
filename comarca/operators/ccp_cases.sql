SELECT commune_id, count(DISTINCT case_id) AS cases
FROM contacts
WHERE service = 'CCP' AND case_id IS NOT NULL
  AND contact_on >= DATE '2023-01-01' AND contact_on < DATE '2024-01-01'
GROUP BY commune_id
