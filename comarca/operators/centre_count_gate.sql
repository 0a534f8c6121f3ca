WITH names(region) AS (VALUES ('Arica y Parinacota'), ('Tarapacá'), ('Antofagasta'), ('Atacama'),
  ('Coquimbo'), ('Valparaíso'), ('O''Higgins'), ('Maule'), ('Ñuble'), ('Biobío'), ('La Araucanía'),
  ('Los Ríos'), ('Los Lagos'), ('Aysén'), ('Magallanes'), ('Región Metropolitana')),
counts AS (SELECT n.region, count(c.row_idx) AS n_centres
           FROM names n LEFT JOIN centres c ON c.region = n.region GROUP BY n.region)
SELECT region, n_centres,
       CASE WHEN n_centres = 0 THEN 'no_centres' WHEN n_centres > 3 THEN 'too_many_centres'
            ELSE 'ok' END AS status
FROM counts
