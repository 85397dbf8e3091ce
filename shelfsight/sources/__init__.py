"""Readers and writers for the panel, demand feed, assortment, requests and scores."""

from shelfsight.sources.tables import (read_table, read_panel, read_demand, read_assortment,
                                       read_requests, read_holdout_scores, parse_iso_date)
from shelfsight.sources.csv import write_panel_csv, read_panel_csv

__all__ = ["read_table", "read_panel", "read_demand", "read_assortment", "read_requests",
           "read_holdout_scores", "parse_iso_date", "write_panel_csv", "read_panel_csv"]
