-- The yearly figures of raw tables whose rows stand together in a table `held`.
WITH raw_cases AS (SELECT *, jumlah AS jumlah_kasus FROM held WHERE target_table = 'raw_cases'),
raw_treated AS (SELECT *, jumlah AS jumlah_pengobatan FROM held WHERE target_table = 'raw_treated'),
raw_recovered AS (SELECT *, jumlah AS jumlah_kesembuhan FROM held WHERE target_table = 'raw_recovered'),
raw_successes AS (SELECT *, jumlah AS jumlah_keberhasilan_pengobatan FROM held WHERE target_table = 'raw_successes'),
raw_suspects AS (SELECT *, jumlah AS jumlah_terduga FROM held WHERE target_table = 'raw_suspects'),
raw_deaths AS (SELECT *, jumlah AS jumlah_kematian FROM held WHERE target_table = 'raw_deaths'),
raw_children AS (SELECT *, jumlah AS jumlah_anak FROM held WHERE target_table = 'raw_children')
FROM ${allocated_yearly_controls}
