-- uses: exogenous_rows
SELECT * FROM exogenous_rows WHERE plant_id IS NOT NULL
