"""Streaming, backfill and repair jobs that connect the plans to sinks and checkpoints."""
