-- Distinct documents changed in each ledger run's window, per main collection (zeros included).
WITH d AS (
  SELECT 'User' AS collection, ref_id, ts FROM user_docs UNION ALL SELECT 'Content', ref_id, ts FROM content_docs
  UNION ALL SELECT 'AuthToken', ref_id, ts FROM auth_token_docs UNION ALL SELECT 'Pin', ref_id, ts FROM pin_docs
  UNION ALL SELECT 'Upload', ref_id, ts FROM upload_docs UNION ALL SELECT 'Backup', ref_id, ts FROM backup_docs
), g AS (
  SELECT r.id AS run_id, c.collection, r.dump_started_at AS s, r.dump_ended_at AS e
  FROM migration_runs r CROSS JOIN (VALUES ('User'), ('Content'), ('AuthToken'), ('Pin'), ('Upload'), ('Backup')) AS c(collection)
)
SELECT g.run_id, g.collection, count(DISTINCT d.ref_id) AS changed
FROM g LEFT JOIN d ON d.collection = g.collection AND d.ts < g.e AND (g.s IS NULL OR d.ts >= g.s)
GROUP BY g.run_id, g.collection
