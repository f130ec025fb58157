"""Structured Streaming jobs: ingest dump files, score arriving comments, keep daily shares.

Every job records its progress in a checkpoint folder and writes to a
file sink (or a stateful operator's durable state), so it can be stopped at
any point and restarted without losing or repeating records.
"""
