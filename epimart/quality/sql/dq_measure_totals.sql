-- uses: all_reports, fact_adult, fact_child
WITH fed(table_name, code, year, sex, amount) AS (
    SELECT table_name, kode_kabupaten_kota, tahun,
        if(table_name IN ('raw_suspects', 'raw_deaths'), NULL, jenis_kelamin), amount
    FROM (
        UNPIVOT fact_adult
        ON jumlah_kasus AS raw_cases, jumlah_terduga AS raw_suspects, jumlah_diobati AS raw_treated,
            jumlah_sembuh AS raw_recovered, jumlah_berhasil_diobati AS raw_successes,
            jumlah_meninggal AS raw_deaths
        INTO NAME table_name VALUE amount
    )
    UNION ALL
    SELECT 'raw_children', kode_kabupaten_kota, tahun, NULL, jumlah_kasus FROM fact_child
), reports AS (
    SELECT *, EXISTS (
        FROM fed
        WHERE fed.table_name = r.table_name AND code = kode_kabupaten_kota AND year = tahun
            AND sex IS NOT DISTINCT FROM kategori
    ) AS used
    FROM all_reports AS r
    WHERE table_name NOT IN ('raw_case_totals', 'raw_diseases') AND jumlah > 0 AND tahun BETWEEN 2010 AND 2025
), loaded AS (
    SELECT table_name, year AS tahun, sum(amount) AS amount FROM fed GROUP BY ALL
)
SELECT table_name, tahun, sum(jumlah)::BIGINT AS raw_total,
    sum(if(used, 0, jumlah))::BIGINT AS lost_total, ifnull(max(amount), 0)::BIGINT AS fact_total,
    fact_total - raw_total + lost_total AS overcount
FROM reports LEFT JOIN loaded USING (table_name, tahun)
GROUP BY table_name, tahun
