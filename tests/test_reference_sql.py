"""Each query against its DuckDB reference SQL over the same tables (small and odd data)."""

import pytest
from motorlens.plans import  pricing
from tests.compare import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_colour_premium_on_a_listed_brand(spark, data_root, scale):
    """The colour premium of the brand most listed in 2020, named in mixed case to test the match."""
    folder = data_dir(scale)
    brand = duck("SELECT brand FROM car_ads WHERE production_year = 2020 AND brand IS NOT NULL "
                 "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1", folder)["brand"][0]
    asked = brand.swapcase()
    got = pricing.colour_premium(spark, folder, brand=asked, year=2020, min_rows=10)
    assert got.count() > 0
    assert_same(got, pricing.colour_premium_sql(asked, 2020, 10), folder, keys=["colour"], rel=1e-9, abs_tol=1e-9)
