"""Restartable Structured Streaming versions of the counting jobs.

The word and subscriber counters are streaming aggregations that keep their running totals in Spark's
state store under the checkpoint folder; each micro-batch's changed rows are written by
``foreachBatch`` into ``<out>/batch_id=<n>`` and the current table is the latest row of every key.
The per-IP job, which also quarantines bad lines, aggregates each micro-batch once into partial sums
and rejects and writes both under the batch id; its current table is the sum of the partials. Either
way a replayed batch replaces its own folder, so every batch lands exactly once, and a stopped job
restarted with the same checkpoint resumes after the last committed batch.
"""

from batchlens.streaming.tables import compact, current_table, maintain_table, stream_table, summed_table
from batchlens.streaming.jobs import (
    start_ip_traffic_totals,
    start_subscriber_traffic,
    start_word_count,
    streaming_ip_traffic_totals,
    streaming_subscriber_traffic,
    streaming_word_count,
)

__all__ = [
    "compact",
    "current_table",
    "maintain_table",
    "stream_table",
    "summed_table",
    "start_ip_traffic_totals",
    "start_subscriber_traffic",
    "start_word_count",
    "streaming_ip_traffic_totals",
    "streaming_subscriber_traffic",
    "streaming_word_count",
]
