"""Every job with a reference query returns exactly what the query returns."""

from __future__ import annotations

import importlib
import os

import pytest

from compare import diff, duck

PLAN_MODULES = ["ingest", "production", "dispatch", "acks", "replies", "audit", "exports"]


def _cases():
    for mod in PLAN_MODULES:
        sql_mod = importlib.import_module(f"fleetbridge.plans.{mod}_sql")
        for const in sorted(dir(sql_mod)):
            if const.endswith("_SQL") and not const.startswith("_"):
                yield mod, const[:-4].lower(), getattr(sql_mod, const)


CASES = list(_cases())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    if request.param == "odd":
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
        if not os.path.isdir(root):
            root = os.path.join(data_dir, "odd")
        if not os.path.isdir(root):
            pytest.skip("no odd tables")
    else:
        root = os.path.join(data_dir, request.param)
    return root, duck(root)


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, tables, mod, name, sql):
    root, con = tables
    job = getattr(importlib.import_module(f"fleetbridge.plans.{mod}"), name)
    problem = diff(job(spark, root), con, sql)
    assert problem is None, problem
