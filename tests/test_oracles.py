"""Each exact job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from partnerlens.operators import entities as ent
from partnerlens.plans import jobs
from tests.conftest import assert_frames_equal, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_master_matches_reference_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    m = jobs.master(spark, base)
    actual = m.drop("extracted_location").toPandas()
    expected = duck(base).execute(ent.MASTER_WITHOUT_LOCATION_SQL).df()
    assert_frames_equal(actual, expected, "restaurant_id")
    ident = jobs.resolve_identity(spark, base).select("restaurant_id", "extracted_location")
    loc = m.select("restaurant_id", "extracted_location").join(ident, "restaurant_id", "left_anti")
    assert loc.filter("extracted_location IS NOT NULL").count() == 0
    same = m.select("restaurant_id", "extracted_location").join(ident, ["restaurant_id", "extracted_location"])
    assert same.count() == ident.join(m.select("restaurant_id"), "restaurant_id").count()
