"""Table pipelines and reports, one module per source system.

Every public job takes ``(spark, landing_root, ...)``: it reads the landed
tables under ``landing_root``, writes curated tables to a fresh folder
under the session's checkpoint root, and returns the resulting DataFrame.
Run parameters (as-of days, cut-offs, run clocks) are keyword arguments.
"""
