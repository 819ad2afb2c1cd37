"""Every job runs over the small odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from listwarden.plans import (
                              screening_jobs)


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_screening_keeps_one_row_per_party_on_odd_tables(spark, odd):
    df = screening_jobs.screen_parties(spark, odd)
    assert df.count() == df.select("id_tercero").distinct().count()
