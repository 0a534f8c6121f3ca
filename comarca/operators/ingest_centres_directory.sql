SELECT c.row_idx, c.centre, c.address, c.region,
       coalesce(c.region IN ('Arica y Parinacota', 'Tarapacá', 'Antofagasta', 'Atacama', 'Coquimbo',
                             'Valparaíso', 'O''Higgins', 'Maule', 'Ñuble', 'Biobío', 'La Araucanía',
                             'Los Ríos', 'Los Lagos', 'Aysén', 'Magallanes', 'Región Metropolitana'),
                false) AS region_ok,
       EXISTS (SELECT 1 FROM centres d
               WHERE d.row_idx < c.row_idx AND d.centre IS NOT DISTINCT FROM c.centre
                 AND d.centre_code IS NOT DISTINCT FROM c.centre_code
                 AND d.opened_on IS NOT DISTINCT FROM c.opened_on AND d.phone IS NOT DISTINCT FROM c.phone
                 AND d.address IS NOT DISTINCT FROM c.address
                 AND d.region IS NOT DISTINCT FROM c.region) AS duplicate
FROM centres c
