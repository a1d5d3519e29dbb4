-- The ledger row with the greatest id.
SELECT * FROM migration_runs WHERE id = (SELECT max(id) FROM migration_runs)
