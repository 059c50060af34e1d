-- Deliveries and requests per UTC hour and status once all have arrived.
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, status,
    count(*) AS n_deliveries, count(DISTINCT request_id) AS n_requests
FROM score_requests JOIN ${request_intake} USING (request_id)
GROUP BY ALL
