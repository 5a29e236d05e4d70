"""Schemas, readers, writers and the versioned table used for streaming upserts."""
