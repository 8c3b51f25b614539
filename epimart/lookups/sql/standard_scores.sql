-- uses: yearly_case_totals
SELECT *, avg(total_kasus) OVER () AS mean_kasus, stddev_samp(total_kasus) OVER () AS stddev_kasus,
    (total_kasus - mean_kasus) / nullif(stddev_kasus, 0) AS score
FROM yearly_case_totals
