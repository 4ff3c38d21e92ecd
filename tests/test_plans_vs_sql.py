"""Every job with a ``<NAME>_SQL`` constant returns the same rows as that SQL on DuckDB."""

import importlib
import os

import pytest

from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

MODULES = ["readings", "ticks", "text", "actions", "logins", "orders", "alerts", "sites"]


def _pairs():
    for mod_name in MODULES:
        mod = importlib.import_module(f"eventlens.plans.{mod_name}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn_name = name[: -len("_SQL")].lower()
                fn = getattr(mod, fn_name, None)
                if callable(fn):
                    yield pytest.param(fn, getattr(mod, name), id=fn_name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", list(_pairs()))
def test_job_matches_sql(spark, data_root, fn, sql, scale):
    base = os.path.join(data_root, scale)
    got = spark_rows(fn(spark, base))
    want = duck_rows(duck(base), sql)
    assert_same_rows(got, want, f"{fn.__name__}@{scale}")
