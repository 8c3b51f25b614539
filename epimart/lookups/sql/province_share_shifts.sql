-- uses: province_shares
SELECT kode_provinsi, first(case_share ORDER BY tahun) AS first_share,
    last(case_share ORDER BY tahun) AS last_share, last_share > first_share AS has_risen
FROM province_shares
GROUP BY kode_provinsi
