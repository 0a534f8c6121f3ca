SELECT row_idx, region, centre, address FROM centres
