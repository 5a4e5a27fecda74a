"""Check that each plan with a reference query in its ``*_sql`` module returns the same result."""

from importlib import import_module

import pytest

from tests.compare import assert_all_match_sql
from tests.samples import LARGE_SCALE_CONF

MODULES = "relational text storage bayes logistic phrases graph incremental".split()


def get_plans_with_sql(module: str) -> dict[str, tuple]:
    """Return ``{name: (plan, sql)}`` for the module's plans that have a SQL query of the same name."""
    plan_module, sql_module = (
        import_module(f"lexweave.plans.{module}{suffix}") for suffix in ("", "_sql")
    )
    return {
        name: (plan, getattr(sql_module, name.upper()))
        for name, plan in vars(plan_module).items()
        if getattr(plan, "__module__", None) == plan_module.__name__
        and hasattr(sql_module, name.upper())
    }


@pytest.mark.parametrize("module", MODULES)
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_plans_match_reference_sql(spark, request, module, tables):
    conf = LARGE_SCALE_CONF if tables == "odd_tables" else {}
    assert_all_match_sql(
        spark, get_plans_with_sql(module), request.getfixturevalue(tables), conf
    )
