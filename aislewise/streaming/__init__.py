"""Structured Streaming jobs that keep silver and gold tables current as
nightly loads and dropped files arrive.

Each job reads its input with ``readStream`` and applies every micro-batch
with ``foreachBatch``. Progress is recorded in Spark's checkpoint under the
job's state folder; every batch's output goes to its own folder that is
renamed into place only when complete, so a batch replayed after a stop
finds its output and writes nothing twice.
"""
