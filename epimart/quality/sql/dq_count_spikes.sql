-- uses: yearly_case_totals
SELECT kode_kabupaten_kota, tahun, total_kasus, q1 - reach AS lower_fence, q3 + reach AS upper_fence,
    if(total_kasus > q3, 'HIGH', 'LOW') AS side
FROM yearly_case_totals JOIN (
    SELECT kode_kabupaten_kota, quantile_cont(total_kasus, 0.25) AS q1,
        quantile_cont(total_kasus, 0.75) AS q3, 1.5 * (q3 - q1) AS reach
    FROM yearly_case_totals
    GROUP BY kode_kabupaten_kota
    HAVING count(*) >= 5
) USING (kode_kabupaten_kota)
WHERE total_kasus NOT BETWEEN lower_fence AND upper_fence
