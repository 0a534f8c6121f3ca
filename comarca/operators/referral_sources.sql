SELECT service, referral, count(DISTINCT person_id) AS admitted FROM episodes
WHERE admitted_on >= DATE '2023-01-01' AND admitted_on < DATE '2024-01-01'
GROUP BY ALL
