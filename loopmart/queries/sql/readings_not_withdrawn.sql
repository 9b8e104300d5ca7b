SELECT * FROM raw_readings WHERE ingest_batch_id <> (SELECT withdrawn_id FROM last_batch_but_one)
