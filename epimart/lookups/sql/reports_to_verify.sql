FROM raw_cases WHERE tahun >= 2019 AND jumlah_kasus NOT BETWEEN 0 AND 5000
