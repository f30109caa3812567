"""mergeway: incremental ingestion and keyed upserts on Spark DataFrames.

Raw API pages, JSON lines, spreadsheet grids and uploaded workbooks go in;
clean, keyed curated tables come out. The building blocks are plain
``DataFrame -> DataFrame`` functions (see ``mergeway.operators``,
``mergeway.functions``, ``mergeway.sources``) and the table pipelines in
``mergeway.plans`` are compositions of them.
"""

__version__ = "0.1.0"
