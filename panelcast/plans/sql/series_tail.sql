-- uses: split_last_n
SELECT * EXCLUDE (split) FROM split_last_n WHERE from_end <= 3
