"""Structured Streaming jobs: alerts, windowed and running totals, per-key state and ingest.

Windows are event-time windows on the record's own timestamp, so replaying
the same input gives the same answer whatever the arrival order.  Every query
keeps its progress in a checkpoint folder and can be stopped and restarted.
"""
