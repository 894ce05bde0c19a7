"""Incremental ingestion with Structured Streaming.

Sinks are folders of per-micro-batch outputs (``epoch=<id>``).  A batch
that is replayed after a failure overwrites its own folder, and the stream
checkpoint records which source files were consumed, so a stop and restart
neither loses nor doubles rows.  Readers resolve the folders into the
current table (merge on read); :func:`compact` folds them into one base.
"""
