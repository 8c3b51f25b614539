-- uses: mart_region
SELECT * EXCLUDE (total_sembuh, total_meninggal, rank_by_cases),
    tingkat_kematian > 5 AS high_mortality, tingkat_kesembuhan < 50 AS low_recovery,
    if(high_mortality AND low_recovery, 'DANGER', 'WARNING') AS alert_level
FROM mart_region
WHERE high_mortality OR low_recovery
