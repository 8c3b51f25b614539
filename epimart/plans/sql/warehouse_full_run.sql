-- uses: time_members, mart_region, mart_gender, mart_kpi, mart_high_burden, mart_age
SELECT layer, table_name, row_count, count_sum::BIGINT AS count_sum
FROM (
    SELECT 'raw', 'raw_cases', count(*), ifnull(sum(jumlah_kasus), 0) FROM raw_cases
    UNION ALL
    SELECT 'raw', 'raw_treated', count(*), ifnull(sum(jumlah_pengobatan), 0) FROM raw_treated
    UNION ALL
    SELECT 'raw', 'raw_recovered', count(*), ifnull(sum(jumlah_kesembuhan), 0) FROM raw_recovered
    UNION ALL
    SELECT 'raw', 'raw_successes', count(*), ifnull(sum(jumlah_keberhasilan_pengobatan), 0)
    FROM raw_successes
    UNION ALL
    SELECT 'raw', 'raw_suspects', count(*), ifnull(sum(jumlah_terduga), 0) FROM raw_suspects
    UNION ALL
    SELECT 'raw', 'raw_deaths', count(*), ifnull(sum(jumlah_kematian), 0) FROM raw_deaths
    UNION ALL
    SELECT 'raw', 'raw_children', count(*), ifnull(sum(jumlah_anak), 0) FROM raw_children
    UNION ALL
    SELECT 'raw', 'raw_case_totals', count(*), ifnull(sum(jumlah_kasus), 0) FROM raw_case_totals
    UNION ALL
    SELECT 'raw', 'raw_diseases', count(*), ifnull(sum(jumlah_kasus), 0) FROM raw_diseases
    UNION ALL
    SELECT 'staging', 'dim_wilayah', count(*), NULL FROM region_members
    UNION ALL
    SELECT 'staging', 'dim_waktu', count(*), NULL FROM time_members
    UNION ALL
    SELECT 'staging', 'dim_demografi', 4, NULL
    UNION ALL
    SELECT 'staging', 'fact_tuberkulosis', count(*), ifnull(sum(jumlah_kasus), 0) FROM fact_rows
    UNION ALL
    SELECT 'analytics', 'tb_by_region', count(*), ifnull(sum(total_kasus), 0) FROM mart_region
    UNION ALL
    SELECT 'analytics', 'tb_by_gender', count(*), ifnull(sum(total_kasus), 0) FROM mart_gender
    UNION ALL
    SELECT 'analytics', 'tb_kpi_dashboard', count(*), NULL FROM mart_kpi
    UNION ALL
    SELECT 'analytics', 'tb_high_burden_areas', count(*), NULL FROM mart_high_burden
    UNION ALL
    SELECT 'analytics', 'tb_by_age', count(*), ifnull(sum(total_kasus), 0) FROM mart_age
) AS stored(layer, table_name, row_count, count_sum)
