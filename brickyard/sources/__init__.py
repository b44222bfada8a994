"""Readers of the raw tables (with declared schemas) and writers: partitioned,
clustered and bucketed tables, idempotent partition overwrites, upserts by
key with a location swap, layout reports, and external JSON/JDBC/Kafka I/O."""
