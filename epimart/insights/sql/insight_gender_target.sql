-- uses: mart_gender
SELECT jenis_kelamin, (total_kasus + 50) // 100 * 0.1 AS total_kasus_ribuan, persentase_kasus,
    persentase_sembuh AS recovery_rate,
    if(100 * total_sembuh >= 80 * total_kasus, 'Target Met', 'Below Target') AS target_status
FROM mart_gender
WHERE tahun = 2019
