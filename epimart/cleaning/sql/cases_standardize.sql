WITH tidied AS (
    SELECT *, regexp_replace(kode_kabupaten_kota, '[^0-9]', '', 'g') AS digits,
        upper(trim(regexp_replace(nama_kabupaten_kota, '[ \t\xa0]+', ' ', 'g'), ' ')) AS words,
        upper(trim(regexp_replace(jenis_kelamin, '[ \t\xa0]+', ' ', 'g'), ' ')) AS label
    FROM (SELECT DISTINCT * FROM raw_cases)
), cleaned AS (
    SELECT *, repeat('0', 9 - length(digits)) || nullif(digits, '') AS code,
        nullif(if(starts_with(words, 'KAB. '), 'KABUPATEN ' || words[6:], words), '') AS name,
        CASE WHEN label IN ('L', 'LAKI-LAKI') THEN 'LAKI-LAKI'
            WHEN label IN ('P', 'PEREMPUAN') THEN 'PEREMPUAN' END AS sex,
        code IS DISTINCT FROM kode_kabupaten_kota OR name IS DISTINCT FROM nama_kabupaten_kota
            OR sex IS DISTINCT FROM jenis_kelamin AS changed
    FROM tidied
)
SELECT id, code AS kode_kabupaten_kota, name AS nama_kabupaten_kota, sex AS jenis_kelamin,
    jumlah_kasus::BIGINT AS jumlah_kasus, tahun, changed
FROM cleaned
