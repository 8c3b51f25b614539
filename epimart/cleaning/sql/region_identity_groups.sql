WITH RECURSIVE aliases AS (
    SELECT DISTINCT kode_kabupaten_kota AS code, kode_provinsi,
        nullif(upper(trim(nama_kabupaten_kota, ' ')), '') AS name
    FROM raw_cases
    WHERE code IS NOT NULL
), reached(origin, code) AS (
    SELECT DISTINCT code, code FROM aliases
    UNION
    SELECT origin, other.code
    FROM reached JOIN aliases USING (code) JOIN aliases AS other USING (kode_provinsi, name)
)
SELECT origin AS kode_kabupaten_kota, min(code) AS group_code, count(*) AS group_size
FROM reached
GROUP BY origin
