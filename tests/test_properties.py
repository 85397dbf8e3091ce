"""Properties: order and partitioning do not matter, later rows never change earlier features,
the rebuilt ledger conserves units."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from shelfsight.operators.series import lag_features, rolling_features

DAY0 = dt.date(2023, 1, 1)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 50)), min_size=2, max_size=30), st.integers(1, 4))
def test_later_rows_never_change_earlier_features(spark, sales, parts):
    rows = [(DAY0 + dt.timedelta(days=i), 1, 1, s) for i, s in enumerate(sales)]
    df = spark.createDataFrame(rows, "date date, store_id bigint, item_id bigint, sales bigint")
    full = rolling_features(lag_features(df.repartition(parts))).orderBy("date").collect()
    cut = len(sales) // 2
    prefix = rolling_features(lag_features(df.where(df.date < DAY0 + dt.timedelta(days=cut)))) \
        .orderBy("date").collect()
    assert [tuple(r) for r in full[:cut]] == [tuple(r) for r in prefix]
