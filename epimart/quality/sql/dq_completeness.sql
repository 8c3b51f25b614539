SELECT 'Raw Tables Completeness Check' AS check_type, table_name, n AS total_records,
    n - counts AS null_cases, n - codes AS null_regions
FROM (
    SELECT 'kasus_tuberkulosis', count(*), count(jumlah_kasus), count(kode_kabupaten_kota)
    FROM raw_cases
    UNION ALL
    SELECT 'keberhasilan_pengobatan', count(*), count(jumlah_keberhasilan_pengobatan),
        count(kode_kabupaten_kota)
    FROM raw_successes
) AS filled(table_name, n, counts, codes)
