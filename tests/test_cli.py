"""The command line runs the refresh with its gate and publishes snapshots."""

from __future__ import annotations

import uuid

from aislewise.__main__ import main
from aislewise.session import scratch_dir


def test_publish_command(spark, sf001, capsys):
    root = scratch_dir(spark, "cli")
    main(["publish", sf001, f"{root}/layers", f"{root}/share", "3", "--prefix", f"cli_{uuid.uuid4().hex[:8]}"])
    out = capsys.readouterr().out
    assert "kpi_product_reorder" in out and "distinct_bounds" in out
    assert spark.read.parquet(f"{root}/share/kpi_aisle_orders/version=3").count() > 0


def test_audit_command(spark, sf001, capsys):
    main(["audit", sf001])
    assert "landing/sales/" in capsys.readouterr().out
