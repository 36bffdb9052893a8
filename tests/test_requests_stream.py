"""The request log applied as a stream equals a one-at-a-time model, however it is cut."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pillbox.sources.tables import read_table
from pillbox.streaming import requests_stream
from tests.models import Shop, load
from tests.oracle import norm


@pytest.mark.parametrize(("folder", "cuts"), [("small_dir", []), ("odd_dir", [0.4])])
def test_any_cut_gives_the_sequential_result(spark, request, tmp_path, folder, cuts):
    base = request.getfixturevalue(folder)
    data = load(base)
    model = Shop(data)
    for r in data["requests"]:
        model.apply(r)

    log, seqs = read_table(spark, base, "api_requests"), sorted(r["seq"] for r in data["requests"])
    edges = [-1, *[seqs[int(c * len(seqs))] for c in cuts], seqs[-1]]
    for low, high in zip(edges, edges[1:]):  # every piece starts the stream again
        log.where((F.col("seq") > low) & (F.col("seq") <= high)).write.mode("append").parquet(f"{tmp_path}/log")
        requests_stream.start_request_stream(spark, f"{tmp_path}/log", base, f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()

    found = {(r.table_name, r.row_key): tuple(r)[2:] for r in requests_stream.applied_rows(spark, f"{tmp_path}/state").collect()}
    expected = model.changed_rows()
    assert set(found) == set(expected)
    assert {k: (v, expected[k]) for k, v in found.items() if [*map(norm, v)] != [*map(norm, expected[k])]} == {}
    rejected = {r.seq: r.error for r in requests_stream.rejected_requests(spark, f"{tmp_path}/state").collect()}
    assert rejected == {seq: error for seq, error in model.errors.items() if error}
    for name, table in requests_stream.current_tables(spark, base, f"{tmp_path}/state").items():
        assert table.count() == table.select("id").distinct().count() == len(model.rows[name]), name
