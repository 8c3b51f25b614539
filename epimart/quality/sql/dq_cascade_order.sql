-- uses: totals_by_sex
SELECT kode_kabupaten_kota, tahun, jenis_kelamin,
    upper(later.table_name[5:] || ' > ' || earlier.table_name[5:]) AS violation,
    later.total AS later_count, earlier.total AS earlier_count
FROM totals_by_sex AS later
JOIN totals_by_sex AS earlier USING (kode_kabupaten_kota, tahun, jenis_kelamin)
WHERE later.total > earlier.total
    AND violation IN ('TREATED > CASES', 'SUCCESSES > TREATED', 'RECOVERED > SUCCESSES')
