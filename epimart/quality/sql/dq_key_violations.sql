-- uses: all_reports
SELECT table_name, kode_kabupaten_kota, tahun, kategori,
    CASE WHEN kode_kabupaten_kota IS NULL OR tahun IS NULL OR kategori IS NULL
            AND table_name NOT IN ('raw_suspects', 'raw_deaths', 'raw_children', 'raw_case_totals')
        THEN 'NULL KEY' ELSE 'REPEATED KEY' END AS violation,
    count(*) AS row_count, count(DISTINCT jumlah) AS distinct_counts
FROM all_reports
GROUP BY ALL
HAVING violation = 'NULL KEY' OR row_count > 1
