SELECT * EXCLUDE (received_at, created) FROM records
