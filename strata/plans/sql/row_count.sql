SELECT count(*) AS n_rows FROM estimate_rows
