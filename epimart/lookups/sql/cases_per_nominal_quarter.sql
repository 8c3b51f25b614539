-- uses: yearly_figures, time_members
SELECT kuartal, semester, sum(cases)::BIGINT AS total_kasus
FROM yearly_figures JOIN time_members USING (tahun)
WHERE cases > 0
GROUP BY ALL
