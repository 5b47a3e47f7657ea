"""Structured Streaming versions of the incremental loads.

Each job reads a landed table as a file stream, processes micro-batches with
``foreachBatch`` and merges them into a month-partitioned table of a
:class:`kedai.sources.store.TableStore`. Merges are order-independent and idempotent, so
any arrival order or micro-batch split gives the same final table, and a batch replayed
after a restart changes nothing. Source progress lives in the stream's checkpoint
folder under the store.
"""
