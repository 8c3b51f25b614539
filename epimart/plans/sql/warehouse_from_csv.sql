-- uses: raw_csv_import
-- The regional mart of raw tables that hold the accepted lines alone.
WITH accepted AS (
    SELECT *, target_table AS target, kategori AS jenis_kelamin, kategori AS jenis_penyakit
    FROM raw_csv_import
),
raw_cases AS (SELECT *, jumlah AS jumlah_kasus FROM accepted WHERE target = 'raw_cases'),
raw_treated AS (SELECT *, jumlah AS jumlah_pengobatan FROM accepted WHERE target = 'raw_treated'),
raw_recovered AS (SELECT *, jumlah AS jumlah_kesembuhan FROM accepted WHERE target = 'raw_recovered'),
raw_successes AS (
    SELECT *, jumlah AS jumlah_keberhasilan_pengobatan FROM accepted WHERE target = 'raw_successes'
),
raw_suspects AS (SELECT *, jumlah AS jumlah_terduga FROM accepted WHERE target = 'raw_suspects'),
raw_deaths AS (SELECT *, jumlah AS jumlah_kematian FROM accepted WHERE target = 'raw_deaths'),
raw_children AS (SELECT *, jumlah AS jumlah_anak FROM accepted WHERE target = 'raw_children'),
raw_case_totals AS (SELECT *, jumlah AS jumlah_kasus FROM accepted WHERE target = 'raw_case_totals'),
raw_diseases AS (SELECT *, jumlah AS jumlah_kasus FROM accepted WHERE target = 'raw_diseases')
FROM ${mart_region}
