FROM raw_cases
WHERE kode_kabupaten_kota IS NOT NULL AND jumlah_kasus > 0 AND tahun BETWEEN 2010 AND 2025
QUALIFY tahun = max(tahun) OVER ()
