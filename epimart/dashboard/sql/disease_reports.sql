SELECT *, upper(trim(jenis_penyakit, ' ')) AS disease
FROM raw_diseases
WHERE jenis_penyakit IS NOT NULL AND jumlah_kasus > 0 AND tahun BETWEEN 2010 AND 2025
