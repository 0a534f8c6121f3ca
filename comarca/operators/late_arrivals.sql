WITH c AS (SELECT DISTINCT * FROM contacts),
l AS (SELECT service, CAST(year(contact_on) AS INTEGER) AS year,
             CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) - contact_on AS lag FROM c)
SELECT service, year, count(*) AS rows, count(*) FILTER (WHERE lag > 20) AS late_rows,
       CAST(max(lag) AS BIGINT) AS max_lag,
       CAST(count(*) FILTER (WHERE lag > 20) AS DOUBLE) / count(*) AS late_share
FROM l GROUP BY service, year
