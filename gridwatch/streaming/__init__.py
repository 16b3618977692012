"""Structured Streaming forms of the jobs: event-time acceptance, panes,
keyed upserts and the statistics job."""
