-- uses: dash_risk_alerts
WITH starts AS (
    SELECT kode_kabupaten_kota, tahun AS first_year FROM dash_risk_alerts
    EXCEPT
    SELECT kode_kabupaten_kota, tahun + 1 FROM dash_risk_alerts
)
SELECT a.kode_kabupaten_kota, first_year, max(tahun) AS last_year, count(*)::INT AS streak_years,
    count(*) FILTER (alert_level = 'DANGER')::INT AS danger_years, sum(a.total_kasus)::BIGINT AS total_kasus
FROM dash_risk_alerts AS a
ASOF JOIN starts ON a.kode_kabupaten_kota = starts.kode_kabupaten_kota AND tahun >= first_year
GROUP BY ALL
HAVING count(*) >= 2
