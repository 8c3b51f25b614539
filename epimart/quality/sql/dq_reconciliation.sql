-- uses: mart_region, region_members
WITH codes AS (
    SELECT DISTINCT kode_kabupaten_kota AS code FROM raw_cases WHERE code IS NOT NULL
), counted AS (
    SELECT count(*) AS raw_regions,
        count(*) FILTER (code IN (SELECT kode_kabupaten_kota FROM region_members)) AS staging_regions,
        count(*) FILTER (code IN (SELECT kode_kabupaten_kota FROM mart_region)) AS analytics_regions
    FROM codes
)
SELECT 'ETL Pipeline Validation' AS check_type, 'Record Count Comparison' AS validation_aspect, *,
    if(raw_regions = staging_regions, 'PIPELINE CONSISTENT', 'DATA LOSS DETECTED') AS etl_status
FROM counted
