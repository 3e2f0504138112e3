"""End-to-end jobs (build, load, backfill, sync, export, ingest, reload, expand,
daily refresh) and the catalog that runs each job over a folder of tables."""
