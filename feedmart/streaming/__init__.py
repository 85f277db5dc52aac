"""Structured Streaming jobs that process files as they arrive.

Each job takes a streaming DataFrame and a folder, processes the available data and stops. When
rerun with the same folder, it resumes from its checkpoint without losing or duplicating rows. No
job uses a watermark, because feeds and notifications may be days late and must not be dropped.
"""
