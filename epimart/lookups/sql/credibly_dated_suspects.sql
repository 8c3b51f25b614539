FROM raw_suspects WHERE tahun >= 2010 AND tahun <= 2025
