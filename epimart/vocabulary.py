"""Column names and labels, in Indonesian as in the published reports."""

# Report dimension columns.
PROVINCE_CODE = "kode_provinsi"
PROVINCE_NAME = "nama_provinsi"
CODE = "kode_kabupaten_kota"
REGION_NAME = "nama_kabupaten_kota"
YEAR = "tahun"
MONTH = "bulan"
SEX = "jenis_kelamin"
AGE_GROUP = "kategori_usia"
DISEASE = "jenis_penyakit"

# Generic category (sex or disease) and count columns, used when raw tables are unioned.
CATEGORY = "kategori"
COUNT = "jumlah"

# The six measures of the fact table.
CASES = "jumlah_kasus"
SUSPECTS = "jumlah_terduga"
TREATED = "jumlah_diobati"
RECOVERED = "jumlah_sembuh"
SUCCESSES = "jumlah_berhasil_diobati"
DEATHS = "jumlah_meninggal"
MEASURES = (CASES, SUSPECTS, TREATED, RECOVERED, SUCCESSES, DEATHS)

# Data mart totals and rates.
TOTAL_CASES = "total_kasus"
TOTAL_RECOVERED = "total_sembuh"
TOTAL_DEATHS = "total_meninggal"
RECOVERY_RATE = "tingkat_kesembuhan"
MORTALITY_RATE = "tingkat_kematian"
RANK = "rank_by_cases"

# Sex, age group and disease labels.
MALE = "LAKI-LAKI"
FEMALE = "PEREMPUAN"
SEXES = (MALE, FEMALE)
ADULT = "DEWASA"
CHILD = "ANAK"
TUBERCULOSIS = "TUBERKULOSIS"
