-- uses: dim_region_insert_new
SELECT * EXCLUDE (added) FROM dim_region_insert_new WHERE added
