-- uses: yearly_case_totals
SELECT *, avg(total_kasus) OVER () AS mean_kasus, total_kasus - mean_kasus AS excess
FROM yearly_case_totals
