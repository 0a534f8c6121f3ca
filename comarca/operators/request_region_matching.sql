WITH names(name) AS (VALUES ('Arica y Parinacota'), ('Tarapacá'), ('Antofagasta'), ('Atacama'),
  ('Coquimbo'), ('Valparaíso'), ('O''Higgins'), ('Maule'), ('Ñuble'), ('Biobío'), ('La Araucanía'),
  ('Los Ríos'), ('Los Lagos'), ('Aysén'), ('Magallanes'), ('Región Metropolitana')),
lookup AS (
  SELECT strip_accents(lower(name)) AS normal, name AS suggestion FROM names
  UNION ALL SELECT 'rm', 'Región Metropolitana'
  UNION ALL SELECT 'metropolitana', 'Región Metropolitana'),
r AS (
  SELECT request_id, region_text,
         strip_accents(lower(trim(regexp_replace(replace(nfc_normalize(region_text), '’', ''''),
                                                 '\s+', ' ', 'g')))) AS normal
  FROM brief_requests)
SELECT r.request_id, r.region_text, CASE WHEN r.normal <> '' THEN l.suggestion END AS suggestion,
       coalesce(r.region_text IN (SELECT name FROM names), false) AS exact
FROM r LEFT JOIN lookup l ON l.normal = r.normal
