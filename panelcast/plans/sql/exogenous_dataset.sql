-- uses: exogenous_rows
SELECT * EXCLUDE (plant_id) FROM exogenous_rows WHERE plant_id IS NULL
