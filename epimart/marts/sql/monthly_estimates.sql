-- uses: mart_region
SELECT kode_kabupaten_kota, nama_kabupaten_kota, tahun, bulan, total_kasus AS yearly_cases,
    round_even(total_kasus / 12 * (1 + 0.1 * sin(bulan * pi() / 6)), 0)::BIGINT AS cases,
    round_even(total_sembuh / 12 * (1 + 0.1 * sin(bulan * pi() / 6)), 0)::BIGINT AS recovered,
    12 * tahun + bulan AS month_number
FROM (SELECT *, unnest(range(1, 13))::INT AS bulan FROM mart_region)
