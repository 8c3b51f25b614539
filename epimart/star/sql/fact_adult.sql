-- uses: countable_reports, region_members
WITH reports(source, code, year, sex, amount) AS (
    SELECT table_name, kode_kabupaten_kota, tahun, kategori, jumlah FROM countable_reports
)
SELECT code AS kode_kabupaten_kota, year AS tahun, c.sex AS jenis_kelamin, 'DEWASA' AS kategori_usia,
    c.amount AS jumlah_kasus,
    ifnull(suspects.amount, 0) AS jumlah_terduga,
    ifnull(treated.amount, 0) AS jumlah_diobati,
    ifnull(recovered.amount, 0) AS jumlah_sembuh,
    ifnull(successes.amount, 0) AS jumlah_berhasil_diobati,
    ifnull(deaths.amount, 0) AS jumlah_meninggal
FROM (FROM reports WHERE source = 'raw_cases' AND sex IN ('LAKI-LAKI', 'PEREMPUAN')) AS c
LEFT JOIN (FROM reports WHERE source = 'raw_treated') AS treated USING (code, year, sex)
LEFT JOIN (FROM reports WHERE source = 'raw_recovered') AS recovered USING (code, year, sex)
LEFT JOIN (FROM reports WHERE source = 'raw_successes') AS successes USING (code, year, sex)
LEFT JOIN (FROM reports WHERE source = 'raw_suspects') AS suspects USING (code, year)
LEFT JOIN (FROM reports WHERE source = 'raw_deaths') AS deaths USING (code, year)
WHERE code IN (SELECT kode_kabupaten_kota FROM region_members)
