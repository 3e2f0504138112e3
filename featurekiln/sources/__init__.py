"""Reading and writing stored tables: declared-schema scans, schema conformance,
day-partition replacement, full reloads, lookup snapshots and CSV exports."""
