"""Structured Streaming jobs that incrementally update tables as documents arrive.

Documents can arrive weeks late and must still be processed, so no job sets a watermark. Results are independent
of arrival order, micro-batch boundaries and restarts.
"""
