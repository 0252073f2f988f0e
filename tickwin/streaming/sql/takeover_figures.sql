-- uses: run_positions, topic_payloads, decoded_payloads
fetched AS (
    SELECT run_id, symbol, open, close, volume,
           make_timestamp(epoch_us(stopped_at)) AS stop,
           date_trunc('minute', make_timestamp(epoch_us(started_at))) AS origin,
           greatest(arrived_at, make_timestamp(epoch_us(started_at))) AS fetched_at
    FROM positions JOIN decoded USING (topic, partition_id)
    WHERE reason IS NULL
      AND record_offset >= CASE WHEN resumes THEN saved_offset ELSE latest_offset END
),
due AS (
    SELECT run_id, origin, symbol,
           time_bucket(INTERVAL 5 MINUTE, fetched_at, origin) + to_minutes(ahead) AS reported_at,
           round(sum(close) / 10, 6) + 0 AS average,
           round(sum(close) - sum(open), 6) + 0 AS profit,
           round(CASE WHEN count(*) = 1 THEN sum(volume) ELSE sum(abs(volume)) END, 6) + 0 AS traded
    FROM (SELECT *, unnest([5, 10]) AS ahead FROM fetched)
    WHERE stop IS NULL OR reported_at <= stop
    GROUP BY ALL
),
numbers AS (
    SELECT run_id, 'moving_average' AS analysis, reported_at, symbol, average AS number,
           'Moving Average Closing price of %s is %s' AS wording
    FROM due
    UNION ALL
    (SELECT run_id, 'top_profit', reported_at, symbol, profit,
            'Stock with highest profit in last interval is %s with a profit of %s'
     FROM due WHERE NOT isnan(profit)
     QUALIFY row_number() OVER (
         PARTITION BY run_id, reported_at ORDER BY profit DESC, symbol DESC NULLS LAST) = 1)
    UNION ALL
    (SELECT run_id, 'top_volume', reported_at, symbol, traded,
            'Stock with highest volume trade in last interval is %s , with volume %s'
     FROM due WHERE NOT isnan(traded) AND date_diff('minute', origin, reported_at) % 10 = 0
     QUALIFY row_number() OVER (
         PARTITION BY run_id, reported_at ORDER BY traded DESC, symbol DESC NULLS LAST) = 1)
)
