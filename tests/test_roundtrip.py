"""Payments written and read back."""

import pytest

from lyceum.sources.tables import TABLE_ROUNDTRIP_SQL, run_table_roundtrip
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_written_payments_read_back_unchanged(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(run_table_roundtrip(spark, data_dir), duck(data_dir), TABLE_ROUNDTRIP_SQL)
