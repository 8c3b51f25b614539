-- uses: mart_region
SELECT 'Business Rule Validation' AS check_type, count(*) AS total_regions,
    count(*) FILTER (tingkat_kesembuhan > 100) AS invalid_recovery_rate,
    count(*) FILTER (tingkat_kematian > 100) AS invalid_mortality_rate,
    count(*) FILTER (tingkat_kesembuhan < 0) AS negative_recovery_rate,
    count(*) FILTER (tingkat_kematian < 0) AS negative_mortality_rate
FROM mart_region
