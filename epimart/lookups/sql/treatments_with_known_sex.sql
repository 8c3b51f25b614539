FROM raw_treated WHERE jenis_kelamin = 'LAKI-LAKI' OR jenis_kelamin = 'PEREMPUAN'
