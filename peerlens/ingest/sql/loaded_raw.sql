-- uses: loaded_rows
SELECT * EXCLUDE (delivery_id), ingested_at: now() FROM loaded_rows
