-- uses: insight_top_regions, insight_gender_target, insight_care_cascade, insight_monthly_trend
SELECT report, row_count, ifnull(total, 0)::DECIMAL(18, 1) AS control_total
FROM (
    SELECT 'insight_top_regions', count(*), sum(total_kasus)::BIGINT FROM insight_top_regions
    UNION ALL
    SELECT 'insight_gender_target', count(*), sum(total_kasus_ribuan) FROM insight_gender_target
    UNION ALL
    SELECT 'insight_care_cascade', count(*), sum(terdiagnosis)::BIGINT FROM insight_care_cascade
    UNION ALL
    SELECT 'insight_monthly_trend', count(*), sum(kasus_bulanan)::BIGINT FROM insight_monthly_trend
) AS exported(report, row_count, total)
