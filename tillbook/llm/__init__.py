"""Text preprocessing for language-model training: filtering, deduplication, scoring and packing.

Each module defines one DataFrame operator; ``queries`` applies them to a directory of tables.
Operators select only the columns they need, so extra columns never cause name collisions, and empty
input produces empty output. Intermediate tables are written to ``spark.checkpoint.dir``, and every
task is deterministic, so losing an executor only requires retrying the tasks it was running.
"""
