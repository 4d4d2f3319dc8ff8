"""Multi-step jobs that write: loading, publishing, incremental loads,
upserts, deletes and the report suite."""
