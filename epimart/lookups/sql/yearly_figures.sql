-- uses: countable_reports
SELECT kode_kabupaten_kota, tahun,
    sum(if(table_name = 'raw_cases', jumlah, 0))::BIGINT AS cases,
    sum(if(table_name = 'raw_case_totals', jumlah, 0))::BIGINT AS case_total,
    sum(if(table_name = 'raw_suspects', jumlah, 0))::BIGINT AS suspects,
    sum(if(table_name = 'raw_recovered', jumlah, 0))::BIGINT AS recovered,
    sum(if(table_name = 'raw_deaths', jumlah, 0))::BIGINT AS deaths,
    sum(if(table_name = 'raw_children', jumlah, 0))::BIGINT AS children
FROM countable_reports
GROUP BY ALL
