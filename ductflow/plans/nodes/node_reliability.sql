-- uses: node_sessions
WITH lives AS (
    SELECT *, end_reason = 'death' AS died,
           (epoch_us(coalesce(end_ts, greatest(birth_ts, TIMESTAMP '2025-03-10')))
            - epoch_us(birth_ts)) / 60000000 AS uptime,
           (lead(epoch_us(birth_ts)) OVER node - epoch_us(end_ts)) / 60000000 AS outage
    FROM node_sessions
    WINDOW node AS (PARTITION BY group_id, node_id ORDER BY birth_ts, birth_id)
)
SELECT group_id, node_id, count(*) AS births, count(*) FILTER (died) AS deaths,
       count(*) FILTER (died AND uptime < 5) AS unexpected_deaths,
       sum(uptime) / nullif(deaths, 0) AS mean_uptime_minutes,
       avg(outage) FILTER (died) AS mean_outage_minutes,
       max(outage) FILTER (died) AS max_outage_minutes,
       last(died ORDER BY birth_ts, birth_id) AS is_down
FROM lives
GROUP BY ALL
