SELECT region,
       CASE WHEN region IN ('Maule', 'Biobío') THEN 'Región del ' || region
            WHEN region = 'Región Metropolitana' THEN region
            ELSE 'Región de ' || region END AS label
FROM (SELECT DISTINCT region FROM territories)
