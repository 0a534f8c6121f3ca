SELECT region, region || '.xlsx' AS workbook,
       'Minuta ' || CASE WHEN region IN ('Maule', 'Biobío') THEN 'Región del ' || region
                         WHEN region = 'Región Metropolitana' THEN region
                         ELSE 'Región de ' || region END || '.docx' AS document
FROM (SELECT DISTINCT region FROM territories)
