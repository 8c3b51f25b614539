-- uses: yearly_case_totals
SELECT quantile_cont(total_kasus, 0.25) AS q1, quantile_cont(total_kasus, 0.75) AS q3
FROM yearly_case_totals
