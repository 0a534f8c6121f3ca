WITH located_e AS (
  SELECT coalesce(t.region, 'Sin información') AS region, e.service, e.person_id, year(e.admitted_on) AS year
  FROM episodes e LEFT JOIN territories t ON t.commune_id = e.commune_id
  WHERE e.service IN ('SSR', 'SIC', 'CCP')),
located_c AS (
  SELECT coalesce(t.region, 'Sin información') AS region, c.service,
         CASE WHEN c.service = 'CCP' THEN c.case_id ELSE c.contact_id END AS unit, year(c.contact_on) AS year
  FROM contacts c LEFT JOIN territories t ON t.commune_id = c.commune_id
  WHERE c.service IN ('SSR', 'SIC', 'CCP')),
adm AS (SELECT region, service, year, count(DISTINCT person_id) AS n FROM located_e GROUP BY ALL),
att AS (SELECT region, service, year, count(DISTINCT unit) AS n FROM located_c GROUP BY ALL),
grid AS (
  SELECT r.region, s.service, y.year
  FROM (SELECT DISTINCT region FROM territories UNION SELECT 'Sin información') r
  CROSS JOIN (VALUES ('SSR'), ('SIC'), ('CCP')) s(service)
  CROSS JOIN (SELECT CAST(range AS BIGINT) AS year FROM range(2018, 2025)) y),
full_grid AS (
  SELECT g.region, g.service, g.year, coalesce(adm.n, 0) AS admitted, coalesce(att.n, 0) AS attentions
  FROM grid g LEFT JOIN adm USING (region, service, year) LEFT JOIN att USING (region, service, year))
SELECT cur.region, cur.service, CAST(cur.year AS INTEGER) AS year,
       cur.admitted, prev.admitted AS prev_admitted,
       CASE WHEN prev.admitted <> 0 THEN cur.admitted / prev.admitted - 1 END AS admitted_change,
       cur.attentions, prev.attentions AS prev_attentions,
       CASE WHEN prev.attentions <> 0 THEN cur.attentions / prev.attentions - 1 END AS attentions_change
FROM full_grid cur JOIN full_grid prev
  ON prev.region = cur.region AND prev.service = cur.service AND prev.year = cur.year - 1
WHERE cur.year BETWEEN 2019 AND 2024
