-- uses: dq_completeness, dq_consistency, dq_outliers, dq_dimension_integrity
-- uses: dq_business_rules, dq_reconciliation
SELECT check_type, n::BIGINT AS findings, n = 0 AS passed
FROM (
    SELECT check_type, sum(null_cases + null_regions) FROM dq_completeness GROUP BY ALL
    UNION ALL SELECT 'Data Consistency Check', count(*) FROM dq_consistency
    UNION ALL SELECT 'Outlier Detection', count(*) FROM dq_outliers
    UNION ALL SELECT check_type, total_records - unique_regions FROM dq_dimension_integrity
    UNION ALL SELECT check_type, list_sum([*COLUMNS('_rate$')]) FROM dq_business_rules
    UNION ALL SELECT check_type, raw_regions - staging_regions FROM dq_reconciliation
) AS counted(check_type, n)
