-- uses: clean_facts
WITH calendar AS (
    SELECT
        category,
        CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period
    FROM clean_facts
    GROUP BY category
)
SELECT category, period, coalesce(fsum(quantity), 0) AS quantity, count(quantity) AS n_facts
FROM calendar LEFT JOIN clean_facts USING (category, period)
GROUP BY category, period
