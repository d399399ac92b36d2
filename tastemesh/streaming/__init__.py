"""Structured Streaming jobs that incrementally update stored tables.

None of them sets a watermark, so late ratings are never dropped. Except for the online factor
model, their results do not depend on arrival order, batch boundaries or restarts.
"""
