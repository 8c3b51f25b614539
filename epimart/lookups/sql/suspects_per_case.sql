-- uses: yearly_figures
SELECT kode_kabupaten_kota, tahun, cases, suspects,
    (20000 * suspects + cases) // nullif(2 * cases, 0) * 0.0001 AS suspects_per_case
FROM yearly_figures
WHERE cases + suspects > 0
