"""Structured Streaming over landed feed files: ingestion, upsert and type 2 merges per
micro-batch, each with a checkpoint so a restart resumes after the last committed batch."""
