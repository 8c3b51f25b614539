-- uses: mart_kpi
SELECT metric_name, metric_value, target_value, achievement_rate FROM mart_kpi WHERE target_value > 0
