-- One row per candle of every body that is a JSON array of arrays.
WITH pages AS (
  SELECT page_id, fetched_at, body FROM candle_pages
  WHERE CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
    THEN coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'ARRAY')), TRUE)
    ELSE FALSE END
),
c AS (SELECT page_id, fetched_at, unnest(CAST(json(body) AS VARCHAR[][])) AS c FROM pages)
SELECT page_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       make_timestamp(TRY_CAST(c[1] AS BIGINT) * 1000) AS open_time,
       CASE WHEN isfinite(TRY_CAST(c[2] AS DOUBLE)) THEN TRY_CAST(c[2] AS DOUBLE) END AS open,
       CASE WHEN isfinite(TRY_CAST(c[3] AS DOUBLE)) THEN TRY_CAST(c[3] AS DOUBLE) END AS high,
       CASE WHEN isfinite(TRY_CAST(c[4] AS DOUBLE)) THEN TRY_CAST(c[4] AS DOUBLE) END AS low,
       CASE WHEN isfinite(TRY_CAST(c[5] AS DOUBLE)) THEN TRY_CAST(c[5] AS DOUBLE) END AS close,
       CASE WHEN isfinite(TRY_CAST(c[6] AS DOUBLE)) THEN TRY_CAST(c[6] AS DOUBLE) END AS volume,
       make_timestamp(TRY_CAST(c[7] AS BIGINT) * 1000) AS close_time,
       CASE WHEN isfinite(TRY_CAST(c[8] AS DOUBLE)) THEN TRY_CAST(c[8] AS DOUBLE) END AS quote_volume,
       TRY_CAST(c[9] AS BIGINT) AS trade_count,
       CASE WHEN isfinite(TRY_CAST(c[10] AS DOUBLE)) THEN TRY_CAST(c[10] AS DOUBLE) END AS taker_base_volume,
       CASE WHEN isfinite(TRY_CAST(c[11] AS DOUBLE)) THEN TRY_CAST(c[11] AS DOUBLE) END AS taker_quote_volume
FROM c
