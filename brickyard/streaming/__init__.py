"""Structured Streaming over the traffic topic: Kafka or replayed-export
sources, ingest with quarantine and geo enrichment, event-time windows,
sessions, dedup, late-data upserts and count windows."""
