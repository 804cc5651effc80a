"""Structured Streaming jobs: continuous loads and the client-deletion trigger.

Each job reads a feed with the file stream source (new Parquet files in the
feed's folder become new micro-batches), keeps its progress and state in a
checkpoint folder, and writes with an exactly-once sink, so a stopped job
restarts where it left off and a replayed batch changes nothing.
"""
