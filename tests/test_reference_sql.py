"""Every query that has reference SQL gives the same rows as DuckDB does."""

import pytest

from conftest import data_dir
from helpers import assert_same
from tableshape.plans import cohort, diagnoses, landed, readings, reports

MODULES = [cohort, diagnoses, landed, readings, reports]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, module, name, folder):
    root = data_dir(folder)
    df = getattr(module, name)(spark, root)
    assert_same(df, getattr(module, name.upper() + "_SQL"), root)
