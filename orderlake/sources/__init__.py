"""Reading and writing: feed catalogue, lake tables, high-water marks, schema checks, JDBC
reads and compaction."""
