"""Headered CSV: export then read back gives the same rows; columns bind by name."""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfsight.schema import PANEL_COLUMNS
from shelfsight.sources.csv import read_panel_csv, write_panel_csv
from shelfsight.sources.tables import read_panel


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_round_trip_and_overwrite(spark, sf0001):
    raw = read_panel(spark, sf0001).select(*PANEL_COLUMNS)
    path = os.path.join(tempfile.mkdtemp(prefix="shelfsight-csv-"), "panel")
    write_panel_csv(raw, path)
    write_panel_csv(raw, path)
    back = read_panel_csv(spark, path, date_as_text=True)
    assert back.columns == list(PANEL_COLUMNS)
    assert multiset(back) == multiset(raw)


def test_binds_by_header_and_needs_a_date(spark, sf0001):
    raw = read_panel(spark, sf0001)
    shuffled = ["sales", "date", "stock_on_hand", "item_id", "store_id", "price", "on_promotion",
                "is_holiday", "shipments_received"]
    root = tempfile.mkdtemp(prefix="shelfsight-csv-")
    raw.select(*shuffled).write.option("header", True).csv(os.path.join(root, "a"))
    back = read_panel_csv(spark, os.path.join(root, "a"))
    assert back.columns == list(PANEL_COLUMNS)
    assert back.count() == raw.count()
    assert back.schema["date"].dataType.simpleString() == "date"
    raw.select("store_id", "sales").write.option("header", True).csv(os.path.join(root, "b"))
    with pytest.raises(ValueError, match="date"):
        read_panel_csv(spark, os.path.join(root, "b"))
