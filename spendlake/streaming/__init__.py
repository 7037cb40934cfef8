"""Incremental loads with Structured Streaming.

Landed tables are read as file streams; each micro-batch runs inside
``foreachBatch``, because the loads rank and merge (``row_number`` and a full
outer join), which streaming aggregations do not support.  State is the
zone store itself plus the stream checkpoint: every batch appends what it
read to a history zone keyed by batch id (a replayed batch overwrites its own
output) and then recomputes only the keys or usage days it touched from that
history.  Results therefore do not depend on how input is split into
batches, and no watermark is needed: corrections of any age count.
"""
