SELECT DISTINCT * EXCLUDE etl_batch_id FROM run_feed
