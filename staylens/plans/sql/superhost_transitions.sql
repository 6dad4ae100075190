, status AS (
    SELECT host_id, month_year, bool_or(host_is_superhost) AS s FROM merged
    WHERE host_id IS NOT NULL GROUP BY 1, 2 HAVING bool_or(host_is_superhost) IS NOT NULL
), lagged AS (
    SELECT *, lag(s) OVER (PARTITION BY host_id ORDER BY month_year) AS p FROM status
)
SELECT host_id, month_year, CASE WHEN s THEN 'gained' ELSE 'lost' END AS change
FROM lagged WHERE p IS NOT NULL AND p <> s
