-- uses: plant_panel, split_by_fraction
WITH cells AS (
    SELECT
        geo, plant_id, category, period, sequence_split AS split, quantity,
        unnest([1, 2, 3, 4, 5]) AS slot,
        unnest([quantity, n_sites, n_active_sites, month(period), quarter(period)]) AS value
    FROM plant_panel JOIN split_by_fraction USING (geo, plant_id, category, period)
),
ranges AS (
    SELECT slot, min(value) AS low, coalesce(nullif(max(value) - min(value), 0), 1) AS width
    FROM cells
    WHERE split = 'train'
    GROUP BY slot
)
SELECT
    geo, plant_id, category, period, split,
    max((value - low) / width) FILTER (slot = 1) AS quantity_scaled,
    max((value - low) / width) FILTER (slot = 2) AS n_sites_scaled,
    max((value - low) / width) FILTER (slot = 3) AS n_active_sites_scaled,
    max((value - low) / width) FILTER (slot = 4) AS month_scaled,
    max((value - low) / width) FILTER (slot = 5) AS quarter_scaled,
    round(max(quantity), 6) AS quantity_restored
FROM cells JOIN ranges USING (slot)
GROUP BY ALL
