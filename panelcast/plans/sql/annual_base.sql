-- uses: clean_facts
SELECT CAST(year(period) AS INT) AS year, category, fsum(quantity) AS quantity
FROM clean_facts
GROUP BY ALL
