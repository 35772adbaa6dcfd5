"""Structured Streaming jobs: dump files and feed revisions as they arrive.

Every job writes through ``foreachBatch`` into folders keyed by the batch
id (written once: a replayed batch that already finished is skipped) or
guarded by an anti-join on the row key, so a micro-batch replayed after a
restart from the checkpoint neither adds rows twice nor deletes anything.  Readers in each module turn the written folders into
the current table.
"""
