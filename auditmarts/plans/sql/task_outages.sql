WITH runs AS (
    SELECT DISTINCT name, timezone('Europe/Berlin', query_start_time)::DATE AS day FROM task_history
), missed AS (
    SELECT name, unnest(generate_series(min(day), DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM runs GROUP BY name
    EXCEPT SELECT name, day FROM runs
)
SELECT name, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days,
       max(day) = DATE '2024-06-30' AS ongoing
FROM (SELECT *, day - (row_number() OVER (PARTITION BY name ORDER BY day))::INTEGER AS stretch FROM missed)
GROUP BY name, stretch
