-- uses: fact_rows
SELECT jenis_kelamin, kategori_usia, id::BIGINT AS demografi_id,
    ifnull(sum(jumlah_kasus), 0)::BIGINT AS total_kasus
FROM (
    VALUES (1, 'LAKI-LAKI', 'DEWASA'), (2, 'PEREMPUAN', 'DEWASA'),
        (3, 'LAKI-LAKI', 'ANAK'), (4, 'PEREMPUAN', 'ANAK')
) AS members(id, jenis_kelamin, kategori_usia)
LEFT JOIN fact_rows USING (jenis_kelamin, kategori_usia)
GROUP BY ALL
