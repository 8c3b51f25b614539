-- uses: disease_reports, region_members
SELECT kode_kabupaten_kota, nama_kabupaten_kota, tahun, sum(cases)::BIGINT AS all_cases,
    sum(if(disease = 'TUBERKULOSIS', cases, 0))::BIGINT AS tb_cases, 100 * tb_cases / all_cases AS tb_share,
    first(disease ORDER BY cases DESC, disease) AS leading_disease
FROM (
    SELECT kode_kabupaten_kota, tahun, disease, sum(jumlah_kasus) AS cases
    FROM disease_reports
    WHERE kode_kabupaten_kota IS NOT NULL
    GROUP BY ALL
) LEFT JOIN region_members USING (kode_kabupaten_kota)
GROUP BY kode_kabupaten_kota, nama_kabupaten_kota, tahun
