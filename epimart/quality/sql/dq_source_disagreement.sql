-- uses: countable_reports
SELECT kode_kabupaten_kota, tahun,
    sum(jumlah) FILTER (table_name = 'raw_cases')::BIGINT AS by_sex,
    sum(jumlah) FILTER (table_name = 'raw_case_totals')::BIGINT AS overall,
    sum(jumlah) FILTER (table_name = 'raw_diseases' AND upper(trim(kategori, ' ')) = 'TUBERKULOSIS')
        ::BIGINT AS by_disease,
    greatest(by_sex, overall, by_disease) - least(by_sex, overall, by_disease) AS spread
FROM countable_reports
GROUP BY kode_kabupaten_kota, tahun
HAVING spread > 0
