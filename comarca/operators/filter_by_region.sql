WITH names(region) AS (VALUES ('Arica y Parinacota'), ('Tarapacá'), ('Antofagasta'), ('Atacama'),
  ('Coquimbo'), ('Valparaíso'), ('O''Higgins'), ('Maule'), ('Ñuble'), ('Biobío'), ('La Araucanía'),
  ('Los Ríos'), ('Los Lagos'), ('Aysén'), ('Magallanes'), ('Región Metropolitana'))
SELECT 'territories' AS source, commune_id AS row_id, region, commune AS name
FROM territories WHERE region IN (SELECT region FROM names)
UNION ALL
SELECT 'centres', row_idx, region, centre FROM centres WHERE region IN (SELECT region FROM names)
