"""Filtered joins against plain ones."""

from __future__ import annotations

import pytest

from reviewlens.llm import id_filter


@pytest.mark.parametrize("bitmaps", [1, 2048])
def test_equals_plain_joins(spark, monkeypatch, bitmaps):
    monkeypatch.setattr(id_filter, "BITMAPS", bitmaps)
    ids = [*range(0, 40_000, 7), None]
    rows = spark.createDataFrame([*((i, f"text {i}") for i in range(20_000)), (3, "again"), (7, "again"), (None, "no id")], "doc_id int, text string")
    wanted = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    kept = id_filter.rows_without(rows, wanted)
    assert kept.columns == rows.columns
    assert kept.exceptAll(rows.join(wanted, "doc_id", "left_anti")).isEmpty()
    assert kept.count() == rows.join(wanted, "doc_id", "left_anti").count()
    assert sorted(r.text for r in id_filter.rows_with(rows, wanted).collect()) == sorted(r.text for r in rows.join(wanted, "doc_id").collect())
    assert id_filter.rows_without(rows, wanted.limit(0)).count() == rows.count()
