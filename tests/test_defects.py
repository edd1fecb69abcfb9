"""Tests for injecting data quality defects (duplicates and nulls)."""

import pytest

from tests.compare import assert_rows_equal, to_tuples
from tests.shop import make_ledger_row
from tillroll.operators import defects
from tillroll.plans import inputs, loading
from tillroll.schemas import ORDER_COLUMNS


def test_defects_match_configured_rates_and_preserve_other_values(spark, tables):
    input_dir = tables(
        order_ledger=[make_ledger_row(order_id=str(n), sales=n) for n in range(20_000)]
    )
    original_df = inputs.ledger(spark, input_dir).select(*ORDER_COLUMNS)
    corrupted_pdf = loading.inject_defects(spark, input_dir).toPandas()
    assert corrupted_pdf.order_id.nunique() == 20_000
    assert corrupted_pdf.duplicated().sum() / 20_000 == pytest.approx(
        defects.DUPLICATE_RATE, rel=0.15
    )
    null_rates = corrupted_pdf.isna().mean()
    assert null_rates[null_rates > 0].to_dict() == pytest.approx(
        defects.NULL_RATES, rel=0.2
    )
    assert set(map(tuple, corrupted_pdf.dropna().to_numpy())) <= set(
        to_tuples(original_df)
    )


def test_defects_do_not_depend_on_partitioning(spark, awkward_dir):
    ledger_df = inputs.ledger(spark, awkward_dir)
    expected = to_tuples(defects.inject_defects(ledger_df))
    assert_rows_equal(defects.inject_defects(ledger_df.repartition(3)), expected)
