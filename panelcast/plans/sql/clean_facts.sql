-- uses: typed_reports
SELECT report_id, period, geo, plant_id, category, quantity
FROM typed_reports
WHERE period IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL
