SELECT * REPLACE (if(jumlah_kematian < 0, NULL, jumlah_kematian) AS jumlah_kematian) FROM raw_deaths
