SELECT service, commune_id, count(DISTINCT person_id) AS admitted
FROM episodes
WHERE service IN ('SSR', 'SIC', 'CCP')
  AND admitted_on >= DATE '2023-01-01' AND admitted_on < DATE '2024-01-01'
GROUP BY service, commune_id
