"""Structured Streaming jobs that incrementally update published tables as files arrive.

Late data is never dropped, so no job sets a watermark, and all results are independent of
arrival order and micro-batch boundaries.
"""
