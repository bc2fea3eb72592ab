WITH lags AS (
    SELECT CAST(broker_time AS DATE) AS arrival_day, zone, (epoch_us(broker_time) - epoch_us(event_ts)) / 1e6 AS lag
    FROM live
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY arrival_day, zone ORDER BY lag) AS reached,
           count(*) OVER (PARTITION BY arrival_day, zone) AS n
    FROM lags
)
SELECT arrival_day, zone, count(*) AS n_messages,
       count(*) FILTER (lag > 600) AS n_late, count(*) FILTER (lag < 0) AS n_early,
       min(lag) FILTER (reached >= 50 * n) AS median_lag, min(lag) FILTER (reached >= 95 * n) AS p95_lag,
       max(lag) AS max_lag
FROM ranked
GROUP BY ALL
