"""End-to-end jobs: consolidate, clean, publish, refresh and incremental upsert."""
