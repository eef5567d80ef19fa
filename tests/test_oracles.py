"""Every query that has reference SQL beside it must agree with DuckDB.

A query ``name`` in a ``riskloom.plans`` module has reference SQL when the
same module defines ``NAME_SQL``. Both run over the same Parquet tables at
sf0.01 and over the odd tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import riskloom.plans as plans
from tests.conftest import assert_same_rows, data_root, duck_for, rows_of_duck, rows_of_spark


def _pairs():
    found = []
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"riskloom.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr not in ("TXNS_SQL", "RAW_SQL", "PAIRS_SQL"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(mod, name, None)
                if callable(fn):
                    found.append((name, fn, getattr(mod, attr)))
    return sorted(found, key=lambda p: p[0])


PAIRS = _pairs()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_reference_sql(spark, scale, name, fn, sql):
    data_dir = os.path.join(data_root(), scale)
    got = rows_of_spark(fn(spark, data_dir))
    want = rows_of_duck(duck_for(data_dir), sql)
    assert_same_rows(got, want, f"{name}@{scale}")
