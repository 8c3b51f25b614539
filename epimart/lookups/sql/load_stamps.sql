-- uses: mart_gender
SELECT count(*) AS stamped_rows, least(count(*), 1) AS loads FROM mart_gender
