"""Structured Streaming jobs: the producer in watch mode, the consumer, live counts,
lag monitoring, deduplication and task state upserts."""
