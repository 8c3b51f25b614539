-- uses: monthly_case_totals
SELECT kode_kabupaten_kota, tahun, total_kasus, max(kasus_bulanan) AS busiest_month,
    min(kasus_bulanan) AS quietest_month
FROM monthly_case_totals
GROUP BY ALL
