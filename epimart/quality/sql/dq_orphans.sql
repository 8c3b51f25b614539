-- uses: all_reports, region_members, time_members
SELECT table_name, dimension, key_value, count(*) AS row_count,
    ifnull(sum(jumlah), 0)::BIGINT AS count_sum
FROM (
    SELECT table_name, 'dim_wilayah' AS dimension, kode_kabupaten_kota AS key_value, jumlah
    FROM all_reports ANTI JOIN region_members USING (kode_kabupaten_kota)
    UNION ALL
    SELECT table_name, 'dim_waktu', tahun::TEXT, jumlah
    FROM all_reports ANTI JOIN time_members USING (tahun)
    UNION ALL
    SELECT table_name, 'dim_demografi', kategori, jumlah
    FROM all_reports
    WHERE table_name <> 'raw_diseases' AND kategori NOT IN ('LAKI-LAKI', 'PEREMPUAN')
)
WHERE key_value IS NOT NULL
GROUP BY ALL
