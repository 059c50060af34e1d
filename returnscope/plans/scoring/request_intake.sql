-- The status of every distinct request.
SELECT request_id, status, customer_id FROM ${checked_requests}
