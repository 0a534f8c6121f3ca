SELECT request_id, region_text,
       coalesce(region_text IN ('Arica y Parinacota', 'Tarapacá', 'Antofagasta', 'Atacama', 'Coquimbo',
                                'Valparaíso', 'O''Higgins', 'Maule', 'Ñuble', 'Biobío', 'La Araucanía',
                                'Los Ríos', 'Los Lagos', 'Aysén', 'Magallanes', 'Región Metropolitana'),
                false) AS is_valid,
       CASE WHEN region_text IN ('Arica y Parinacota', 'Tarapacá', 'Antofagasta', 'Atacama', 'Coquimbo',
                                 'Valparaíso', 'O''Higgins', 'Maule', 'Ñuble', 'Biobío', 'La Araucanía',
                                 'Los Ríos', 'Los Lagos', 'Aysén', 'Magallanes', 'Región Metropolitana')
            THEN region_text END AS region
FROM brief_requests
