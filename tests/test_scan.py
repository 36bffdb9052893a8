"""The bucketed keyed scan equals a plain sequential scan, whatever the bucket size."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from pillbox.operators.scan import Scan, keyed_scan


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=40),
       st.sampled_from([1, 2, 3, 7, 1000]))
def test_scan_matches_sequential(spark, rows, bucket):
    data = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, seq long, v int")
    got = {r.seq: (r.last_incl, r.last_excl, r.total, r.top_before) for r in keyed_scan(
        df, "k", "seq", [Scan("last_incl", "v", "last"), Scan("last_excl", "v", "last", inclusive=False),
                         Scan("total", "v", "sum"), Scan("top_before", "v", "max", inclusive=False)],
        bucket_size=bucket).collect()}
    state = {}
    for k, i, v in data:
        last, total, top = state.get(k, (None, 0, None))
        before = (last, top)
        if v is not None:
            last = v
            total += v
        state[k] = (last, total, top if v is None else (v if top is None else max(top, v)))
        assert got[i] == (last, before[0], total, before[1]), (k, i, v)
