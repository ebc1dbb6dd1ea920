"""Streaming jobs that update stored tables as rows or files arrive in a directory.

Given a trigger interval, a `start_*` function returns a running query; without one, it processes the available data
and returns. Either way it checkpoints to its `out_dir` and resumes from there on restart. Each micro-batch is committed
with its batch ID, so replays are idempotent. There are no watermarks, so late data is never dropped.

Each stream has a companion job that replays an input table through it in chunks, restarting the query between chunks.
This backfills the tables in its `out_dir`. The stream can then resume from the inbox there as new files arrive.
"""
