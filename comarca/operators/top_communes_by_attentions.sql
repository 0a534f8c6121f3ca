WITH per_service AS (
  SELECT c.commune_id, c.service,
         count(DISTINCT CASE WHEN c.service = 'CCP' THEN c.case_id ELSE c.contact_id END) AS n
  FROM contacts c
  WHERE c.service IN ('SSR', 'SIC', 'CCP')
    AND c.contact_on >= DATE '2023-01-01' AND c.contact_on < DATE '2024-01-01'
  GROUP BY ALL),
per_commune AS (
  SELECT t.region, t.commune_id, t.commune, CAST(sum(p.n) AS BIGINT) AS attentions
  FROM per_service p JOIN territories t ON t.commune_id = p.commune_id
  GROUP BY ALL HAVING sum(p.n) > 0),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY attentions DESC, commune, commune_id)
                 AS INTEGER) AS rank
  FROM per_commune)
SELECT region, rank, commune_id, commune, attentions FROM ranked WHERE rank <= 5
