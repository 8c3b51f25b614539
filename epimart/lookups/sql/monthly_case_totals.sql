-- uses: yearly_case_totals
SELECT *, round_even(total_kasus / 12 * (1 + 0.1 * sin(bulan * pi() / 6)), 0)::BIGINT AS kasus_bulanan
FROM (SELECT *, unnest(range(1, 13))::INT AS bulan FROM yearly_case_totals)
