"""Structured Streaming jobs that load files as they arrive.

Spark checkpoints each stream's progress and may replay the last micro-batch after a crash. Every job here
is idempotent: it commits each batch atomically and detects replays from the stored state.
"""
