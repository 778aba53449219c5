"""Structured Streaming jobs.

Every job here is restartable: it keeps a checkpoint, and its per-batch
writers replace the output of their own ``batch_id``, so a batch replayed after
a failure or restart replaces itself instead of adding copies. Windowed counts
are written per batch as partial counts and summed when read, which keeps
every late row (however late) without holding state across batches.
"""
