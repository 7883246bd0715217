"""Structured Streaming jobs that incrementally update tables as postings arrive.

No job uses a watermark, because postings can arrive days or months late and must all be counted.
Each job can be stopped at any time and restarted on the same folder with exactly-once semantics.
"""
