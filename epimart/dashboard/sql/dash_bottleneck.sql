-- uses: insight_care_cascade
SELECT kode_kabupaten_kota, nama_kabupaten_kota,
    ['DETECTION', 'TREATMENT', 'RECOVERY'][list_position(rates, list_min(rates))] AS weakest_stage,
    list_min(rates) AS weakest_rate, rates[1] - rates[3] AS detection_recovery_gap
FROM (
    SELECT *, [
        100 * terdiagnosis / terduga, 100 * diobati / terdiagnosis, 100 * sembuh / nullif(diobati, 0)
    ] AS rates
    FROM insight_care_cascade
)
