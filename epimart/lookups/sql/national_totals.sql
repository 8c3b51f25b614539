-- uses: yearly_figures
SELECT tahun, sum(cases)::BIGINT AS total_kasus, min(cases) AS smallest_region, max(cases) AS largest_region
FROM yearly_figures
WHERE cases > 0
GROUP BY ALL
