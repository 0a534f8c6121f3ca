SELECT row_idx, centre, region, 1 AS coordinators, 1 AS psychologists, 1 AS social_workers, 1 AS lawyers
FROM centres
