"""Every job that carries a SQL statement of its result agrees with that SQL in DuckDB.

Run on the smallest table set and on the set with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from surveylens.plans import (
    associations,
    classifiers,
    feed,
    preparation,
    profiling,
    quality,
    rules,
)

MODULES = [profiling, associations, preparation, classifiers, quality, rules, feed]


def _jobs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    out.append((mod, job))
    return out


JOBS = _jobs()


@pytest.mark.parametrize("mod,job", JOBS, ids=[j for _, j in JOBS])
def test_small(spark, small_dir, mod, job):
    assert_same(getattr(mod, job)(spark, small_dir), duck(small_dir, getattr(mod, job.upper() + "_SQL")))


@pytest.mark.parametrize("mod,job", JOBS, ids=[j for _, j in JOBS])
def test_odd(spark, odd_dir, mod, job):
    assert_same(getattr(mod, job)(spark, odd_dir), duck(odd_dir, getattr(mod, job.upper() + "_SQL")))
