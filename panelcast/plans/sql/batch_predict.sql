-- uses: point_features, point_scores
SELECT geo, plant_id, category, period, quantity, coalesce(score, 0) AS prediction
FROM point_features LEFT JOIN point_scores USING (geo, plant_id, category, period)
