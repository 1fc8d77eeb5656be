"""Reference SQL for the streaming-log queries (DuckDB dialect, views named after tables)."""

STREAM_LOG_RETENTION = """
SELECT f.folder_id, f.log, f.batch_id, f.path, f.bytes, f.owner AS removable_by
FROM stream_log_folders f
WHERE f.batch_id <= (SELECT max(c.batch_id) FROM stream_log_folders c
                     WHERE c.log = f.log AND c.kind = 'compacted' AND c.committed_at IS NOT NULL)
  AND (f.committed_at IS NULL
       OR (f.kind = 'compacted' AND f.batch_id < (SELECT max(c.batch_id) FROM stream_log_folders c
                                                  WHERE c.log = f.log AND c.kind = 'compacted' AND c.committed_at IS NOT NULL))
       OR (f.kind = 'batch' AND NOT EXISTS (SELECT 1 FROM stream_log_readers r
                                            WHERE r.log = f.log AND r.next_batch <= f.batch_id)))"""
