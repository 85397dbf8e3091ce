"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the warehouse tables (``stock_daily``, ``store_demand``,
``assortment``, ``score_requests``, ``holdout_scores``), runs one report,
check or model step as a Spark plan, and returns the result DataFrame.  Jobs
that must persist a table write it below the session's shared checkpoint
folder and return the written table read back, which also cuts the lineage.
"""
