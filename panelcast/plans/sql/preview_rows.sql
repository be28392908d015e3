-- uses: master_table
SELECT * FROM master_table ORDER BY period, geo, category LIMIT 5
