-- uses: raw_csv_import
-- Every row has the stage at which it arrives. A replaced or keyless case row loses only its count, and so
-- keeps its name and year known, as the stored dimensions do.
WITH arrivals AS MATERIALIZED (
    SELECT *, kategori AS jenis_kelamin,
        if(file_id IN (SELECT file_id FROM csv_lines WHERE sent_at < '2026-03-01'), 2, 4) AS arrives
    FROM raw_csv_import
    UNION ALL BY NAME SELECT * RENAME (jumlah_kasus AS jumlah), 'raw_cases' AS target_table, 3 AS arrives
    FROM raw_cases_next
    UNION ALL BY NAME SELECT * RENAME (jumlah_kasus AS jumlah), 'raw_cases' AS target_table, 1 AS arrives
    FROM raw_cases
    UNION ALL BY NAME SELECT * RENAME (jumlah_pengobatan AS jumlah), 'raw_treated' AS target_table, 1 AS arrives
    FROM raw_treated
    UNION ALL BY NAME SELECT * RENAME (jumlah_kesembuhan AS jumlah), 'raw_recovered' AS target_table, 1 AS arrives
    FROM raw_recovered
    UNION ALL BY NAME SELECT * RENAME (jumlah_keberhasilan_pengobatan AS jumlah), 'raw_successes' AS target_table, 1 AS arrives
    FROM raw_successes
    UNION ALL BY NAME SELECT * RENAME (jumlah_terduga AS jumlah), 'raw_suspects' AS target_table, 1 AS arrives
    FROM raw_suspects
    UNION ALL BY NAME SELECT * RENAME (jumlah_kematian AS jumlah), 'raw_deaths' AS target_table, 1 AS arrives
    FROM raw_deaths
    UNION ALL BY NAME SELECT * RENAME (jumlah_anak AS jumlah), 'raw_children' AS target_table, 1 AS arrives
    FROM raw_children
), revised AS MATERIALIZED (
    SELECT * REPLACE (if(target_table = 'raw_cases' AND arrives < 3 AND EXISTS (
        FROM raw_cases_next AS n
        WHERE n.kode_kabupaten_kota = a.kode_kabupaten_kota AND n.tahun = a.tahun AND n.jenis_kelamin = a.jenis_kelamin
    ), NULL, jumlah) AS jumlah)
    FROM arrivals AS a
)
SELECT 1 AS stage, * FROM (WITH held AS (FROM arrivals WHERE arrives <= 1) FROM ${controls_of_held_rows})
UNION ALL
SELECT 2 AS stage, * FROM (WITH held AS (FROM arrivals WHERE arrives <= 2) FROM ${controls_of_held_rows})
UNION ALL
SELECT 3 AS stage, * FROM (WITH held AS (FROM revised WHERE arrives <= 3) FROM ${controls_of_held_rows})
UNION ALL
SELECT 4 AS stage, * FROM (WITH held AS (FROM revised WHERE arrives <= 4) FROM ${controls_of_held_rows})
