WITH names(name) AS (VALUES ('Arica y Parinacota'), ('Tarapacá'), ('Antofagasta'), ('Atacama'),
  ('Coquimbo'), ('Valparaíso'), ('O''Higgins'), ('Maule'), ('Ñuble'), ('Biobío'), ('La Araucanía'),
  ('Los Ríos'), ('Los Lagos'), ('Aysén'), ('Magallanes'), ('Región Metropolitana')),
folded AS (SELECT name, strip_accents(lower(trim(name))) AS normal FROM names),
flagged AS (
  SELECT c.row_idx, c.region,
         c.region IS NULL OR c.region NOT IN (SELECT name FROM names) AS unknown_region,
         (SELECT f.name FROM folded f
          WHERE f.normal = strip_accents(lower(trim(regexp_replace(nfc_normalize(c.region), '\s+', ' ', 'g')))))
           AS suggestion,
         (SELECT min(d.row_idx) FROM centres d
          WHERE d.row_idx < c.row_idx AND d.centre IS NOT DISTINCT FROM c.centre
            AND d.centre_code IS NOT DISTINCT FROM c.centre_code
            AND d.opened_on IS NOT DISTINCT FROM c.opened_on AND d.phone IS NOT DISTINCT FROM c.phone
            AND d.address IS NOT DISTINCT FROM c.address
            AND d.region IS NOT DISTINCT FROM c.region) AS duplicate_of,
         c.address IS NULL OR trim(c.address) = '' AS missing_address
  FROM centres c)
SELECT * FROM flagged WHERE unknown_region OR duplicate_of IS NOT NULL OR missing_address
