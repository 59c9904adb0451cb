"""Structured Streaming jobs over landing streams.

Each job reads landings with ``readStream`` (a declared schema, files in
landing order), processes every micro-batch with ``foreachBatch`` and writes
the batch's result under ``<target>/epoch=<id>``. A replayed epoch overwrites
its own folder, so restarts from the checkpoint neither lose nor double
count. Targets are merge-on-read: readers resolve the latest version of each
key over all epochs with a partial aggregate, and a compaction can rewrite
them at any time.
"""
