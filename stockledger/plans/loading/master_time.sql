-- The time at which the masters are read. At the end of time, visible means current.
SELECT TIMESTAMP 'infinity' AS read_at
