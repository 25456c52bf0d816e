"""Every job with a SQL statement beside it matches DuckDB on the same tables.

Jobs are discovered from the ``plans`` modules: a constant ``NAME_SQL`` is the
statement of the job ``name``.  Both run over the same Parquet tables, at
two scales and on the odd-rows copy (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import embargo_spark.plans as plans_pkg
from tests.compare import assert_same, rows_of_duck, rows_of_spark
from tests.conftest import duck


def _cases():
    out = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"embargo_spark.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(mod, name, None)
                if callable(fn) and getattr(fn, "__module__", None) == mod.__name__:
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{name}"))
    return out


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, job, sql, scale):
    from tests.conftest import data_root
    import os

    data_dir = os.path.join(data_root(), scale)
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_duck(duck(data_dir), sql)
    assert_same(got, want, job.__name__)
