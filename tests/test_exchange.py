"""Request builders and response loaders against independently written SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck, sf_dir
from firmspark.operators import exchange
from firmspark.plans import queries

CASES = [
    ("name_variants", exchange.NAME_VARIANTS_SQL),
    ("crawl_targets", exchange.CRAWL_TARGETS_SQL),
    ("load_hits", exchange.LOAD_HITS_SQL),
    ("load_structured_profiles", exchange.LOAD_STRUCTURED_PROFILES_SQL),
    ("load_page_profiles", exchange.LOAD_PAGE_PROFILES_SQL),
    ("load_detailed_facts", exchange.LOAD_DETAILED_FACTS_SQL),
    ("load_synthesized_profiles", exchange.LOAD_SYNTHESIZED_PROFILES_SQL),
    ("format_offerings", exchange.FORMAT_OFFERINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    d = sf_dir(folder)
    assert_same(getattr(queries, name)(spark, d), duck(d), sql)


@pytest.mark.parametrize("name", ["load_synthesized_profiles", "load_elements", "format_offerings"])
def test_runs_with_rows(spark, name):
    df = getattr(queries, name)(spark, sf_dir("odd"))
    assert df.count() > 0
