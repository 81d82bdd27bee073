"""A flat upload becomes a star by its values alone and comes back unchanged."""

from __future__ import annotations

import pytest

from ticketlake.operators import star
from ticketlake.plans import inference_jobs
from ticketlake.plans.common import model


def rows_of(df):
    return sorted(map(repr, (tuple(row) for row in df.collect())))


def odd_upload(spark):
    """Made-up rows with NULL, empty, blank and padded values, numbers, flags and lists; `a_key` looks like a key column."""
    values = [None, "", " ", "Red", "red ", "RED"]
    rows = [(n, values[n % 6], n % 3, None if n % 6 == 0 else "warm" if n % 6 > 2 else "cold", n % 2 == 0, ["x", None, "x"][: n % 4] or None, n * 1.5, "v" + str(n % 7))
            for n in range(120)]
    return spark.createDataFrame(rows, "id long, a string, code int, kind string, flag boolean, tags array<string>, price double, a_key string")


@pytest.mark.parametrize("refine", [False, True])
def test_an_upload_comes_back_unchanged(spark, refine):
    upload = odd_upload(spark)
    fact, dims = star.split_upload(upload)
    assert set(dims) == {"a_key_", "code_key", "kind_key", "flag_key", "a_key_key"}
    assert fact.columns == ["id", "a_key_", "code_key", "kind_key", "flag_key", "tags", "price", "a_key_key"]
    if refine:
        small, wide = star.refine_star(fact, dims)
        moved = set(fact.columns) - set(small.columns)
        assert "kind_key" in moved
        for key, dim in wide.items():
            small = small.join(dim.drop(dims[key].columns[1]), key, "left") if len(dim.columns) > 2 else small
        fact = small.select(*fact.columns)
    assert rows_of(star.join_upload(fact, dims)) == rows_of(upload)


def test_renamed_columns_give_the_same_star(spark):
    upload = odd_upload(spark)
    renamed = upload.toDF(*[f"x{n}" for n in range(len(upload.columns))])
    assert list(star.column_roles(upload).values()) == list(star.column_roles(renamed).values())
    assert rows_of(star.split_upload(upload)[0]) == rows_of(star.split_upload(renamed)[0])


def test_deliveries_come_back_unchanged(spark, small_dir):
    latest = model(spark, small_dir).latest
    assert rows_of(inference_jobs.restore_export_from_star(spark, small_dir)) == rows_of(latest)
