-- uses: cases_standardize
WITH loadable AS (
    FROM (
        SELECT *, false AS cleaned FROM raw_cases
        UNION ALL BY NAME
        SELECT *, true AS cleaned FROM cases_standardize
    )
    QUALIFY count(nama_kabupaten_kota) OVER (PARTITION BY cleaned, kode_kabupaten_kota) > 0
        AND kode_kabupaten_kota IS NOT NULL AND jumlah_kasus > 0 AND tahun BETWEEN 2010 AND 2025
        AND jenis_kelamin IN ('LAKI-LAKI', 'PEREMPUAN')
)
SELECT tahun, count(*) FILTER (NOT cleaned) AS reports_as_sent,
    sum(if(cleaned, 0, jumlah_kasus))::BIGINT AS cases_as_sent,
    count(*) FILTER (cleaned) AS reports_standardized,
    sum(if(cleaned, jumlah_kasus, 0))::BIGINT AS cases_standardized,
    cases_standardized - cases_as_sent AS cases_gained
FROM loadable
GROUP BY tahun
