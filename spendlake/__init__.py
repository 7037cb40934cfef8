"""spendlake: cloud billing ELT and reporting on Spark.

Landed AWS cost responses and GCP billing-export lines are flattened into one
provider-neutral daily spend schema (the conform zone), reduced to the newest
amount per spend key (the clean zone) and reported on.  Everything is
expressed with DataFrame / Structured Streaming operations so that Catalyst
plans the work and it scales with the input.

Layout:

* ``functions`` - schemas and column expressions (JSON parsing, casts, widths,
  surrogate ids).
* ``sources`` - readers for the landed tables and the zone store (sinks).
* ``operators`` - DataFrame -> DataFrame building blocks (flattening,
  deduplication, rollups, merge, reports, sketches).
* ``plans`` - end-to-end jobs that read tables from a folder and compose the
  operators; each takes ``(spark, data_dir)``.
* ``streaming`` - incremental loads with checkpointed Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
