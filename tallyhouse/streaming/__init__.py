"""Structured Streaming versions of the jobs.

Rows may arrive arbitrarily late and corrections may apply to years-old data, so no job uses a watermark.
State is kept in the target table itself: a micro-batch reads only the partitions it affects and rewrites
only the folders that contain a changed row. Every job can be stopped and restarted without losing or
duplicating rows.
"""
