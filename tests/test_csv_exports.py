"""CSV exports read the same as Parquet ones."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from partnerlens.sources.tables import MISSING_CELLS, SCHEMAS, read_table


@pytest.mark.parametrize("name", ["bookings", "reviews", "partner_catalog", "page_views"])
def test_csv_table_equals_parquet_table(spark, data_root, name):
    base = f"{data_root}/odd"
    table = read_table(spark, base, name)
    texts = [f.name for f in SCHEMAS[name].fields if f.dataType.simpleString() == "string"]
    expected = table.withColumns({c: F.when(~F.col(c).isin("", *MISSING_CELLS), F.col(c)) for c in texts})
    folder = tempfile.mkdtemp(prefix="exports-")
    written = {c: F.to_json(c) if t.startswith("array") else F.col(c).cast("string") for c, t in table.dtypes}
    (table.withColumns(written).write.option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{name}.csv"))
    actual = read_table(spark, folder, name, fmt="csv")
    assert actual.schema == table.schema
    assert actual.exceptAll(expected).count() == 0 and expected.exceptAll(actual).count() == 0
