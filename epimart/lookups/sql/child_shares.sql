-- uses: yearly_figures
SELECT kode_kabupaten_kota, tahun, case_total AS cases, children,
    (2000 * children + case_total) // nullif(2 * case_total, 0) * 0.1 AS child_share
FROM yearly_figures
WHERE case_total + children > 0
