SELECT level, name, communes, parents, parents > 1 AS ambiguous FROM (
  SELECT 'commune' AS level, commune AS name, count(*) AS communes,
         count(DISTINCT (province, region)) AS parents FROM territories GROUP BY commune
  UNION ALL
  SELECT 'province', province, count(*), count(DISTINCT region) FROM territories GROUP BY province
  UNION ALL
  SELECT 'district', district, count(*), count(DISTINCT region) FROM territories GROUP BY district
  UNION ALL
  SELECT 'region', region, count(*), CAST(1 AS BIGINT) FROM territories GROUP BY region)
