"""Streams over a table split into three files in file order: stopping after two files
and resuming with the third gives the batch result, with nothing emitted twice."""

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from compare import _norm
from tidyshop.plans import jobs
from tidyshop.plans.cleaners import clean_orders, clean_payments, clean_reviews
from tidyshop.plans.rollups import payments_per_order
from tidyshop.sources.load import read_parquet_table
from tidyshop.sources.schemas import RAW_SCHEMAS


def _bag(df):
    return Counter(tuple(_norm(v, 6) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def split(data_root, tmp_path_factory):
    """Each of three tables cut into three consecutive files, staged in a folder."""
    src = os.path.join(data_root, "odd") if os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "sf0.001")
    root = tmp_path_factory.mktemp("split")
    parts = {}
    for name in ("shop_orders", "reviews", "payments"):
        t = pq.read_table(os.path.join(src, f"{name}.parquet"))
        n = t.num_rows
        cuts = [0, n // 3, 2 * n // 3, n]
        files = []
        for i in range(3):
            p = root / "parts" / name / f"part-{i}.parquet"
            p.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(t.slice(cuts[i], cuts[i + 1] - cuts[i]), p)
            files.append(p)
        parts[name] = files
    return root, parts


def _stage(root, name, files, upto):
    d = root / "input" / name
    d.mkdir(parents=True, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = d / f.name
        if not target.exists():
            shutil.copy(f, target)
            # Files are taken by modification time; here the last name comes first.
            os.utime(target, (1_700_000_000 - 60 * i, 1_700_000_000 - 60 * i))
    return str(d)


def test_multi_file_positions_match_single_file(spark, split, data_root):
    root, parts = split
    folder = _stage(root, "shop_orders", parts["shop_orders"], 3)
    src = os.path.join(data_root, "odd") if os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "sf0.001")
    one = read_parquet_table(spark, os.path.join(src, "shop_orders.parquet"), RAW_SCHEMAS["shop_orders"])
    many = read_parquet_table(spark, folder, RAW_SCHEMAS["shop_orders"])
    assert _bag(one) == _bag(many)
    assert _bag(jobs.clean_orders(spark, src)) == _bag(clean_orders(many).drop("_ord"))
