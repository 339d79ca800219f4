"""Structured Streaming jobs that keep stored tables up to date as input arrives.

None of them uses a watermark, because statements can arrive months late and must still be included.
"""
