-- uses: fact_rows, region_members
WITH stages(code, name, suspected, diagnosed, treated, recovered) AS (
    SELECT kode_kabupaten_kota, nama_kabupaten_kota, sum(jumlah_terduga)::BIGINT,
        sum(jumlah_kasus)::BIGINT, sum(jumlah_diobati)::BIGINT, sum(jumlah_sembuh)::BIGINT
    FROM fact_rows JOIN region_members USING (kode_kabupaten_kota)
    WHERE tahun = 2019 AND jumlah_terduga > 0
    GROUP BY ALL
)
SELECT code AS kode_kabupaten_kota, name AS nama_kabupaten_kota, suspected AS terduga,
    diagnosed AS terdiagnosis, treated AS diobati, recovered AS sembuh,
    (2000 * diagnosed + suspected) // (2 * suspected) * 0.1 AS detection_rate,
    (2000 * treated + diagnosed) // (2 * diagnosed) * 0.1 AS treatment_rate,
    (2000 * recovered + treated) // nullif(2 * treated, 0) * 0.1 AS success_rate,
    CASE WHEN diagnosed >= 0.70 * suspected AND treated >= 0.90 * diagnosed
            AND recovered >= 0.85 * treated THEN 'Optimal'
        WHEN diagnosed < 0.50 * suspected OR treated < 0.70 * diagnosed THEN 'Critical'
        ELSE 'Moderate' END AS performance_status
FROM stages
WHERE suspected >= 50
