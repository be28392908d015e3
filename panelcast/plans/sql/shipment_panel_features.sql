WITH totals AS (
    SELECT
        upper(trim(n_name)) AS geo,
        CASE
            WHEN regexp_matches(upper(p_type), 'LARGE') THEN 'BULK'
            WHEN regexp_matches(upper(p_type), 'SMALL|MEDIUM') THEN 'COMPACT'
            WHEN regexp_matches(upper(p_type), 'ECONOMY|PROMO') THEN 'BUDGET'
        END AS category,
        CAST(date_trunc('month', l_shipdate) AS DATE) AS period,
        coalesce(sum(l_quantity) FILTER (isfinite(l_quantity)), 0) AS quantity
    FROM lineitem
    JOIN supplier ON l_suppkey = s_suppkey
    JOIN nation ON s_nationkey = n_nationkey
    JOIN part ON l_partkey = p_partkey
    WHERE l_shipdate IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    lag(quantity, 1) OVER w AS lag_1,
    lag(quantity, 3) OVER w AS lag_3,
    lag(quantity, 12) OVER w AS lag_12,
    avg(quantity) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS mean_3,
    stddev_samp(quantity) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS std_3
FROM totals
WINDOW w AS (PARTITION BY geo, category ORDER BY period)
QUALIFY lag_12 IS NOT NULL
