"""Jobs that write to a warehouse: seeding, loading, backfilling and publishing."""
