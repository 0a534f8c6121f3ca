WITH e AS (SELECT commune_id, count(*) AS n FROM episodes GROUP BY commune_id),
c AS (SELECT commune_id, count(*) AS n FROM contacts GROUP BY commune_id),
k AS (SELECT commune_id FROM e UNION SELECT commune_id FROM c)
SELECT k.commune_id, coalesce(e.n, 0) AS episode_rows, coalesce(c.n, 0) AS contact_rows
FROM k LEFT JOIN e ON e.commune_id IS NOT DISTINCT FROM k.commune_id
       LEFT JOIN c ON c.commune_id IS NOT DISTINCT FROM k.commune_id
WHERE k.commune_id IS NULL OR k.commune_id NOT IN (SELECT commune_id FROM territories)
