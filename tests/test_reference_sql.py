"""Each named query equals its reference SQL, on regular and on odd data."""

import pytest

from fleetpulse.plans import connectivity, jobs, loads, ovens
from fleetpulse.plans.reference import available, reference_sql
from tests.compare import assert_same, duck

QUERIES = {
    name: getattr(mod, name)
    for mod in (connectivity, ovens, jobs, loads)
    for name in available()
    if hasattr(mod, name)
}
ORDERED = {"edge_count_histogram", "device_count_histogram"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    from tests.conftest import data_root

    root = f"{data_root()}/{request.param}"
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, data, name):
    root, con = data
    df = QUERIES[name](spark, root)
    assert_same(df, con, reference_sql(name), ordered=name in ORDERED)
