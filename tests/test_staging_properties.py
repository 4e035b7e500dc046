"""Staging never raises on arbitrary text and keeps one row per raw row."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carestage.plans import staging
from carestage.schemas import RAW_TABLES, raw_schema

TEXT = st.one_of(
    st.none(),
    st.text(max_size=12),
    st.sampled_from(["", "  ", "Y", "N", " Y", "TRUE", "FALSE", "Yes", "12.0", "1e3", "-2.5", "NaN", "1,204", "$12"]),
)


def _rows(draw_rows, table):
    n = len(RAW_TABLES[table])
    t0 = datetime(2024, 1, 1)
    return [(f"id-{i}", t0 + timedelta(seconds=i), *row[:n]) for i, row in enumerate(draw_rows)]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.lists(TEXT, min_size=34, max_size=34), min_size=1, max_size=25))
def test_models_keep_rows_and_audit_values(spark, rows):
    for view, table in staging.MODEL_SOURCES.items():
        raw = spark.createDataFrame(_rows(rows, table), raw_schema(table))
        out = staging.MODELS[view](raw).collect()
        assert len(out) == len(rows)
        assert sorted((r[0], r[1]) for r in out) == sorted((r[0], r[1]) for r in _rows(rows, table))
