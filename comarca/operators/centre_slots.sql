WITH names(region) AS (VALUES ('Arica y Parinacota'), ('Tarapacá'), ('Antofagasta'), ('Atacama'),
  ('Coquimbo'), ('Valparaíso'), ('O''Higgins'), ('Maule'), ('Ñuble'), ('Biobío'), ('La Araucanía'),
  ('Los Ríos'), ('Los Lagos'), ('Aysén'), ('Magallanes'), ('Región Metropolitana')),
numbered AS (SELECT region, centre, address,
                    row_number() OVER (PARTITION BY region ORDER BY row_idx) AS slot
             FROM centres WHERE region IN (SELECT region FROM names))
SELECT region,
       max(centre) FILTER (WHERE slot = 1) AS centre_1, max(address) FILTER (WHERE slot = 1) AS address_1,
       max(centre) FILTER (WHERE slot = 2) AS centre_2, max(address) FILTER (WHERE slot = 2) AS address_2,
       max(centre) FILTER (WHERE slot = 3) AS centre_3, max(address) FILTER (WHERE slot = 3) AS address_3
FROM numbered GROUP BY region
