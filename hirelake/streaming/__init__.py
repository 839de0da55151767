"""Structured Streaming versions of the loads and reports.

Crawl data can arrive days late and must still be processed, so no job sets a watermark. Results
do not depend on batch boundaries, input order or restarts.

To bound the state used for time windows and deduplication, pass a job a stream with a watermark
on ``fetched_at``. Rows older than the watermark are then dropped.
"""
