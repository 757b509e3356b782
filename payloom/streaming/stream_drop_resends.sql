-- uses: stream_file_ingest
SELECT DISTINCT * EXCLUDE (_loaded_at) FROM stream_file_ingest
