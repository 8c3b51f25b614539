WITH names AS (
    SELECT kode_kabupaten_kota AS code, tahun, nama_kabupaten_kota AS name
    FROM raw_cases
    WHERE code IS NOT NULL AND name IS NOT NULL AND tahun BETWEEN 2010 AND 2025
    GROUP BY code, tahun, name
    QUALIFY row_number() OVER (PARTITION BY code, tahun ORDER BY count(*) DESC, name) = 1
), periods AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY tahun)
        - row_number() OVER (PARTITION BY code, name ORDER BY tahun) AS period
    FROM names
)
SELECT code AS kode_kabupaten_kota,
    row_number() OVER (PARTITION BY code ORDER BY min(tahun))::INT AS version,
    name AS nama_kabupaten_kota, min(tahun) AS first_year, max(tahun) AS last_year,
    max(tahun) = max(max(tahun)) OVER (PARTITION BY code) AS is_current
FROM periods
GROUP BY code, name, period
