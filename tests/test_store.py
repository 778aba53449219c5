"""The routed store: appends, idempotent upserts and per-file replacement."""

from __future__ import annotations

import datetime as dt
import os
from logsieve.plans import shipping

T0 = dt.datetime(2025, 3, 5, 8, 0, 0)


def test_ship_logs_again_into_the_same_store(spark, sf001, scratch):
    def rows(df):
        return sorted(map(str, df.collect()))

    # The first run sees an application log that lacks its later lines.
    early = f"{scratch}/early"
    for name in ("access_lines", "app_log_lines"):
        lines = spark.read.parquet(f"{sf001}/{name}.parquet")
        lines.where("line_no % 50 < 25 or line_no < 100" if name == "access_lines" else "line_no < 41").write.parquet(f"{early}/{name}.parquet")
    path = f"{scratch}/entries"
    shipping.ship_logs(spark, early, path)
    for _ in range(2):
        again = shipping.ship_logs(spark, sf001, path)
        assert rows(again) == rows(shipping.ship_logs(spark, sf001))
