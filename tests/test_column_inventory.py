"""The raw column inventory against the Parquet schema and DuckDB's per-column non-NULL counts."""

from __future__ import annotations

import pytest

from souk.plans.eda import eda_column_inventory
from souk.plans.lake import Lake

from helpers import RAW_NAMES, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inventory_counts_every_raw_column(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = {(r["table_name"], r["column_name"]): (r["column_id"], r["non_null_rows"])
           for r in eda_column_inventory(Lake(spark, base)).collect()}
    con = duck(base)
    want = {}
    for t in RAW_NAMES:
        cols = [row[0] for row in con.execute(f"DESCRIBE {t}").fetchall()]
        counts = con.execute("SELECT " + ", ".join(f'count("{c}")' for c in cols) + f" FROM {t}").fetchone()
        for i, (c, n) in enumerate(zip(cols, counts)):
            want[(t, c)] = (i + 1, n)
    assert got == want
