-- uses: fact_rows, region_members
SELECT 'Data Consistency Check' AS check_type, nama_kabupaten_kota,
    sum(jumlah_kasus)::BIGINT AS total_cases, sum(jumlah_sembuh)::BIGINT AS total_recovered,
    sum(jumlah_meninggal)::BIGINT AS total_deceased, total_recovered + total_deceased AS total_outcomes,
    if(total_outcomes > 0, 'INCONSISTENT: Outcomes > Cases', 'WARNING: No outcomes recorded')
        AS validation_result
FROM fact_rows JOIN region_members USING (kode_kabupaten_kota)
GROUP BY nama_kabupaten_kota
HAVING total_outcomes NOT BETWEEN 1 AND total_cases
