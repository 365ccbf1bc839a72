"""Restartable streaming jobs over landing folders: the ingestion pipelines and two monitors.

Rows may arrive out of order and arbitrarily late, so no job uses a watermark. Each micro-batch ends in a single
idempotent commit, which gives every job exactly-once semantics across restarts.
"""
