"""Sources: envelope tables and streams, Avro and JSON ingest, goal catalog, field specs."""
