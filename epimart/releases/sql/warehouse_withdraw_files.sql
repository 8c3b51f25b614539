-- uses: csv_file_audit
WITH originals AS (FROM csv_lines WHERE file_id IN (SELECT file_id FROM csv_file_audit WHERE copy_of IS NULL))
SELECT kode_kabupaten_kota, tahun, earlier.total_kasus AS previous_kasus, earlier.rank_by_cases AS previous_rank,
    later.total_kasus, later.total_sembuh, later.total_meninggal, later.rank_by_cases
FROM ${warehouse_from_csv} AS earlier
LEFT JOIN (WITH csv_lines AS (FROM originals) FROM ${warehouse_from_csv}) AS later USING (kode_kabupaten_kota, tahun)
