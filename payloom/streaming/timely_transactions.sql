-- uses: stream_file_ingest
SELECT * FROM stream_file_ingest WHERE processed_at + INTERVAL 168 HOUR >= _loaded_at
