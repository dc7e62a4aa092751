"""reelhouse: a film and television catalogue warehouse built with PySpark.

Raw tab-separated dumps are read as text, typed with checked casts,
normalised into eleven tables, validated, pruned of orphans, numbered and
published as one version of a Parquet warehouse.  See ``reelhouse.plans``
for the jobs and ``reelhouse.operators`` for the reusable DataFrame
operators they are built from.
"""
