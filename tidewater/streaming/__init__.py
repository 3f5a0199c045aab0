"""Structured Streaming jobs: change capture, upload loading, streamed audits
and running aggregates. Every job checkpoints, and writes made from
``foreachBatch`` are keyed by batch id so a replayed batch overwrites its
own output instead of adding it twice."""
