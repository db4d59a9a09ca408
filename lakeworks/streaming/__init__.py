"""Incremental loads with Structured Streaming: checkpointed progress, exactly-once sinks."""
