-- uses: region_members
SELECT 'Dimension Integrity' AS check_type, 'dim_wilayah' AS table_name, *,
    if(total_records = unique_regions, 'UNIQUE CONSTRAINT OK', 'DUPLICATE REGIONS FOUND')
        AS integrity_status
FROM (SELECT count(*), count(DISTINCT kode_kabupaten_kota) FROM region_members)
    AS counted(total_records, unique_regions)
