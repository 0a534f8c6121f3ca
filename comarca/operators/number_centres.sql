SELECT row_idx, region, centre,
       CAST(row_number() OVER (PARTITION BY region ORDER BY row_idx) AS INTEGER) AS slot
FROM centres
