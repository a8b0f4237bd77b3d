"""vaultflow: a PySpark library that turns group-membership event logs into a Data Vault
warehouse and analyses it at scale.

Layout:

* ``vaultflow.functions``  -- column expressions (hash keys, calendar tiers, ratios, words).
* ``vaultflow.sources``    -- table readers and the CSV line parser with its reject table.
* ``vaultflow.operators``  -- DataFrame -> DataFrame building blocks (vault loads, audits,
  membership spells, sketches, graph and model jobs).
* ``vaultflow.plans``      -- end-to-end jobs over a folder of tables: reports, table
  layouts and the full vault refresh.  Each job takes ``(spark, tables_dir)``.
* ``vaultflow.streaming``  -- Structured Streaming variants of the loads and counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
