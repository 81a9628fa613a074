-- All columns but row_id, which may be any distinct numbers that rise with the hour.
SELECT * FROM delivered_counts
