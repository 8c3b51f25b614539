-- uses: disease_reports
SELECT kode_provinsi, tahun, disease, sum(jumlah_kasus)::BIGINT AS total_kasus,
    count(DISTINCT kode_kabupaten_kota) AS regions,
    100 * total_kasus / sum(total_kasus) OVER (PARTITION BY kode_provinsi, tahun) AS case_share,
    rank() OVER (PARTITION BY kode_provinsi, tahun ORDER BY total_kasus DESC)::INT AS rank_by_cases
FROM disease_reports
WHERE kode_provinsi IS NOT NULL
GROUP BY kode_provinsi, tahun, disease
