SELECT e.episode_id, e.commune_id,
       coalesce(t.commune, 'Sin información') AS commune,
       coalesce(t.province, 'Sin información') AS province,
       coalesce(t.district, 'Sin información') AS district,
       coalesce(t.region, 'Sin información') AS region
FROM episodes e LEFT JOIN territories t ON t.commune_id = e.commune_id
