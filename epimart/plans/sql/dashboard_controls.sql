SELECT table_name, row_count, ifnull(total, 0) AS control_total
FROM (
    SELECT 'dash_overview', count(*), sum(jumlah_kasus)::DOUBLE FROM ${dash_overview}
    UNION ALL SELECT 'dash_yoy_growth', count(*), sum(case_change)::DOUBLE FROM ${dash_yoy_growth}
    UNION ALL SELECT 'dash_hotspots', count(*), sum(first_rank)::DOUBLE FROM ${dash_hotspots}
    UNION ALL SELECT 'dash_regional_scorecard', count(*), sum(mortality_rate)::DOUBLE FROM ${dash_regional_scorecard}
    UNION ALL SELECT 'dash_bottleneck', count(*), sum(weakest_rate)::DOUBLE FROM ${dash_bottleneck}
    UNION ALL SELECT 'dash_priority_matrix', count(*), sum(priority)::DOUBLE FROM ${dash_priority_matrix}
    UNION ALL SELECT 'dash_urban_rural', count(*), sum(regions)::DOUBLE FROM ${dash_urban_rural}
    UNION ALL SELECT 'dash_child_ratio', count(*), sum(child_cases)::DOUBLE FROM ${dash_child_ratio}
    UNION ALL SELECT 'dash_gender_risk', count(*), sum(recovery_rate)::DOUBLE FROM ${dash_gender_risk}
    UNION ALL SELECT 'dash_adherence_gap', count(*), sum(gap)::DOUBLE FROM ${dash_adherence_gap}
    UNION ALL SELECT 'dash_risk_alerts', count(*), sum(total_kasus)::DOUBLE FROM ${dash_risk_alerts}
    UNION ALL SELECT 'dash_risk_extremes', count(*), sum(rate)::DOUBLE FROM ${dash_risk_extremes}
    UNION ALL SELECT 'dash_risk_headline', count(*), sum(total_kasus)::DOUBLE FROM ${dash_risk_headline}
) AS controls(table_name, row_count, total)
