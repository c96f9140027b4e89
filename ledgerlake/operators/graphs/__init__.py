"""Graph algorithms implemented as joins and aggregations over an edge table with ``src`` and ``dst`` columns.

No step loads more than one block of edges at a time, so a hub is handled like any other hot key. Each iteration
is checkpointed to shared storage, which truncates lineage and limits recomputation after executor loss to one iteration.
"""
