-- Repeats, full loads, gaps and overlaps between consecutive ledger runs.
WITH r AS (
  SELECT id, dump_started_at, dump_ended_at,
         lag(id) OVER (ORDER BY id) AS prev_id,
         lag(dump_started_at) OVER (ORDER BY id) AS prev_start,
         lag(dump_ended_at) OVER (ORDER BY id) AS prev_end
  FROM migration_runs
), k AS (
  SELECT id, prev_id, prev_end, dump_started_at AS start,
         CASE WHEN dump_started_at IS NOT DISTINCT FROM prev_start AND dump_ended_at IS NOT DISTINCT FROM prev_end THEN 'repeat'
              WHEN dump_started_at IS NULL THEN 'full'
              WHEN dump_started_at > prev_end THEN 'gap'
              WHEN dump_started_at < prev_end THEN 'overlap' END AS kind
  FROM r WHERE prev_id IS NOT NULL
)
SELECT id, prev_id, kind, prev_end, start FROM k WHERE kind IS NOT NULL
