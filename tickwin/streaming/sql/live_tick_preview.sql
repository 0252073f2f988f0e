-- uses: previewed_records, number_texts
WITH bars AS (
    SELECT batch_start, place, 'PriceData{' || string_agg(
        field_name || '=' || coalesce(printed, 'null'), ', ' ORDER BY field_order) || '}' AS bar
    FROM numbers LEFT JOIN number_texts ON plain = number::VARCHAR
    GROUP BY ALL
)
SELECT batch_start, place, partition_id, record_offset,
       printf('StockInfo{symbol=''%s'', timestamp=''%s'', priceData=%s}',
              coalesce(symbol, 'null'), coalesce(time_text, 'null'), coalesce(bar, 'null'))
           AS message
FROM previewed LEFT JOIN bars USING (batch_start, place)
