"""Declared schemas, table readers, the store, payload ingest, conforming and auditing."""
