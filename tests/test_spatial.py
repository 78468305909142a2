import itertools

import pyarrow.parquet as pq
from estatelens.plans import profile


def test_small_cells_give_the_same_pairs(spark, sf001):
    from estatelens.operators import spatial as sp
    from estatelens.sources.tables import read_districts, read_small_areas
    small, districts = read_small_areas(spark, sf001), read_districts(spark, sf001)
    fine = sp.containment_pairs(small, districts, "lsoa11cd", ["DistID"], cell_size=500.0)
    coarse = sp.containment_pairs(small, districts, "lsoa11cd", ["DistID"], cell_size=1e7)
    assert {tuple(r) for r in fine.collect()} == {tuple(r) for r in coarse.collect()}


def test_left_join_keeps_every_small_area(spark, sf001):
    tagged = profile.small_areas_by_district(spark, sf001)
    n_small = pq.read_metadata(f"{sf001}/small_areas.parquet").num_rows
    assert tagged.select("lsoa11cd").distinct().count() == n_small
    unmatched = profile.unmatched_small_areas(spark, sf001).count()
    assert tagged.where("PostDist IS NULL").count() == unmatched
