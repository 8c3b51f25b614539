-- uses: mart_region, mart_gender, mart_kpi, mart_high_burden, mart_age
SELECT table_name, n AS row_count, n AS distinct_ids, ifnull(total, 0)::DECIMAL(18, 2) AS control_total
FROM (
    SELECT 'tb_by_region', count(*), sum(tingkat_kesembuhan) FROM mart_region
    UNION ALL SELECT 'tb_by_gender', count(*), sum(persentase_sembuh) FROM mart_gender
    UNION ALL SELECT 'tb_kpi_dashboard', count(*), sum(achievement_rate) FROM mart_kpi
    UNION ALL SELECT 'tb_high_burden_areas', count(*), sum(incidence_rate) FROM mart_high_burden
    UNION ALL SELECT 'tb_by_age', count(*), sum(persentase_kasus) FROM mart_age
) AS stored(table_name, n, total)
