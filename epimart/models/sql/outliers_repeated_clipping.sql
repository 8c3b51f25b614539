-- uses: yearly_case_totals
WITH RECURSIVE passes AS (
    SELECT *, NULL::TEXT AS side, 0 AS removed_in_round FROM yearly_case_totals
    UNION ALL
    SELECT kode_kabupaten_kota, tahun, total_kasus, verdict, removed_in_round + 1
    FROM (
        SELECT *, quantile_cont(total_kasus, 0.25) OVER (PARTITION BY tahun) AS q1,
            quantile_cont(total_kasus, 0.75) OVER (PARTITION BY tahun) AS q3,
            CASE WHEN total_kasus > q3 + 1.5 * (q3 - q1) THEN 'HIGH'
                WHEN total_kasus < q1 - 1.5 * (q3 - q1) THEN 'LOW' END AS verdict
        FROM passes
        WHERE side IS NULL
    )
    QUALIFY count(verdict) OVER (PARTITION BY tahun) > 0
)
FROM passes WHERE side IS NOT NULL
