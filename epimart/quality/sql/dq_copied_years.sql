-- uses: totals_by_sex
WITH figures AS (
    SELECT kode_kabupaten_kota, tahun,
        max(total) FILTER (jenis_kelamin = 'LAKI-LAKI') AS male_cases,
        max(total) FILTER (jenis_kelamin = 'PEREMPUAN') AS female_cases
    FROM totals_by_sex
    WHERE table_name = 'raw_cases'
    GROUP BY ALL
    HAVING count(*) = 2
), runs AS (
    SELECT *, tahun - row_number() OVER (
        PARTITION BY kode_kabupaten_kota, male_cases, female_cases ORDER BY tahun
    ) AS run
    FROM figures
)
SELECT * EXCLUDE (run),
    min(tahun) OVER (PARTITION BY kode_kabupaten_kota, male_cases, female_cases, run) AS original_year
FROM runs
QUALIFY original_year < tahun
