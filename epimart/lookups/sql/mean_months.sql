-- uses: yearly_case_totals
SELECT *, round_even(total_kasus / 12, 0)::BIGINT AS kasus_bulanan FROM yearly_case_totals
