"""Streaming jobs that watch a directory for new files and update stored tables incrementally.

Records can arrive days late and state must never expire, so watermarks are unsuitable and Spark's
state store would grow without bound. The stored tables therefore hold the state, and each
micro-batch reads only the daily partitions that it affects.
"""
