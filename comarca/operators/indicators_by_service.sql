WITH s(service) AS (VALUES ('SSR'), ('SIC'), ('CCP')),
adm AS (
  SELECT service, count(DISTINCT person_id) AS n FROM episodes
  WHERE admitted_on >= DATE '2023-01-01' AND admitted_on < DATE '2024-01-01'
  GROUP BY service),
srv AS (
  SELECT service, count(DISTINCT person_id) AS n FROM episodes
  WHERE admitted_on < DATE '2024-01-01'
    AND (admitted_on >= DATE '2023-01-01' OR closed_on IS NULL OR closed_on >= DATE '2023-01-01')
  GROUP BY service),
att AS (
  SELECT service, count(DISTINCT CASE WHEN service = 'CCP' THEN case_id ELSE contact_id END) AS n
  FROM contacts
  WHERE contact_on >= DATE '2023-01-01' AND contact_on < DATE '2024-01-01'
  GROUP BY service)
SELECT s.service, coalesce(adm.n, 0) AS admitted, coalesce(srv.n, 0) AS served,
       coalesce(att.n, 0) AS attentions
FROM s LEFT JOIN adm USING (service) LEFT JOIN srv USING (service) LEFT JOIN att USING (service)
