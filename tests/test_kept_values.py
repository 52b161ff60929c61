"""Enrichment never replaces a stored value by nothing."""

import pytest
from conftest import sf_dir
from firmspark.plans import queries
from firmspark.sources.tables import read_table

TEXT = ["name", "industry", "hq_address_raw", "prefecture_name", "overview_text", "name_legal", "services_text", "products_text", "personalization_notes", "employee_count_source_url"]


@pytest.mark.parametrize("job", ["enrich_phased", "enrich_with_fallback", "enrich_direct"])
def test_stored_values_stay(spark, job):
    folder = sf_dir("sf0.01")
    before = {r.website: r for r in read_table(spark, folder, "profiles").where("status = 'ok'").collect()}
    after = {r.website: r for r in getattr(queries, job)(spark, folder).collect()}
    assert set(before) <= set(after)
    for website, old in before.items():
        new = after[website]
        lost = [c for c in TEXT if (old[c] or "").strip() and not (new[c] or "").strip()]
        assert not lost, (website, lost)
        assert not old.employee_count or new.employee_count
        assert len(new.pain_hypotheses) >= min(len(old.pain_hypotheses), 3)
