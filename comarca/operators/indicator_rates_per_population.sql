WITH adm AS (
  SELECT commune_id, service, count(DISTINCT person_id) AS n FROM episodes
  WHERE service IN ('SSR', 'SIC', 'CCP') AND admitted_on >= DATE '2023-01-01' AND admitted_on < DATE '2024-01-01'
  GROUP BY ALL),
att AS (
  SELECT commune_id, service, count(DISTINCT CASE WHEN service = 'CCP' THEN case_id ELSE contact_id END) AS n
  FROM contacts
  WHERE service IN ('SSR', 'SIC', 'CCP') AND contact_on >= DATE '2023-01-01' AND contact_on < DATE '2024-01-01'
  GROUP BY ALL),
grid AS (SELECT commune_id, population, s.service FROM territories
         CROSS JOIN (VALUES ('SSR'), ('SIC'), ('CCP')) s(service))
SELECT g.commune_id, g.service, g.population, coalesce(adm.n, 0) AS admitted, coalesce(att.n, 0) AS attentions,
       CASE WHEN g.population <> 0 THEN coalesce(adm.n, 0) * 100000.0 / g.population END AS admitted_rate,
       CASE WHEN g.population <> 0 THEN coalesce(att.n, 0) * 100000.0 / g.population END AS attention_rate
FROM grid g LEFT JOIN adm USING (commune_id, service) LEFT JOIN att USING (commune_id, service)
