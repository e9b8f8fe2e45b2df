-- The event log, with times as plain UTC timestamps.
SELECT event_id, make_timestamp(epoch_us(event_time)) AS event_time, event_type, payload
FROM event_log
