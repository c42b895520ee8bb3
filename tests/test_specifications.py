"""Verify that query results exactly match their SQL specifications."""

import pyarrow as pa
import pytest

from balancete import plans
from tests.support import assert_same_table


@pytest.mark.parametrize(
    "other", [[1.0, 2.0], [1.001, None], [1.0, float("nan")], [1.0], [1.0, None, None]]
)
def test_assert_same_table_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"x": [1.0, None]}), pa.table({"x": other}))
