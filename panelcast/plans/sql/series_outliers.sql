-- uses: plant_panel
WITH fences AS (
    SELECT
        geo, plant_id, category,
        quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM plant_panel
    GROUP BY geo, plant_id, category
    HAVING count(*) >= 12
)
SELECT
    geo, plant_id, category, period, quantity, low_fence, high_fence,
    CASE WHEN quantity < low_fence THEN 'low' ELSE 'high' END AS side
FROM plant_panel JOIN fences USING (geo, plant_id, category)
WHERE quantity NOT BETWEEN low_fence AND high_fence
