-- uses: all_reports
SELECT table_name, count(*) - count(jumlah) AS missing, count(*) FILTER (jumlah < 0) AS negative,
    count(*) FILTER (jumlah = 0) AS zero
FROM all_reports
GROUP BY ALL
