"""Structured Streaming jobs that update tables incrementally.

Events can arrive weeks late and must not be dropped, so no job uses a watermark. Each job produces
the same final rows regardless of arrival order, micro-batch boundaries and restarts.
"""
