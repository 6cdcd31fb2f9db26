-- Requests that timed out or returned a status other than 200 or 204.
SELECT request_id, feed, CAST(ano AS INTEGER) AS ano, CAST(periodo AS INTEGER) AS periodo, tipo_periodo,
  CAST(status AS INTEGER) AS status, error
FROM api_responses WHERE status IS NULL OR status NOT IN (200, 204)
