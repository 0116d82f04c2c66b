"""City names against a plain version; the spellings are made up for the test, some deliberately mis-decoded."""

import os
from collections import Counter, defaultdict

import pytest

from compare import duckdb_rows
from tidyshop.plans import jobs
from tidyshop.plans.cities import standardize_city_names, tidy_name, without_accents
from tidyshop.sources.load import NULL_TOKENS


def test_spellings_share_a_name(spark):
    spellings = {"são paulo": 3, "sÃ£o paulo": 2, "SÃO  PAULO ": 2, "sao paulo": 6, "São Paulo": 1, "santos": 1, "  ": 1, "東京": 1}
    rows = [("SP", c) for c, n in spellings.items() for _ in range(n)] + [("RJ", "são paulo"), ("RJ", "Sao Paulo"), (None, "x"), ("SP", None)]
    found = {(r.state, r.city): (r.standard_city, r.row_count) for r in standardize_city_names(spark.createDataFrame(rows, "state string, city string")).collect()}
    assert found == {("SP", c): ("são paulo" if "aulo" in c.lower() else c.strip(), n) for c, n in spellings.items()} | {
        ("RJ", "são paulo"): ("sao paulo", 1),
        ("RJ", "Sao Paulo"): ("sao paulo", 1),
    }


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_tables_match_a_plain_version(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    parts = (("customer", "customers"), ("seller", "sellers"), ("geolocation", "geolocation"))
    _, rows = duckdb_rows(folder, " UNION ALL ".join(f"SELECT {n}_state, {n}_city FROM {t}" for n, t in parts))
    counts = Counter(r for r in rows if r[0] not in (None, *NULL_TOKENS) and r[1] not in (None, *NULL_TOKENS))
    forms = defaultdict(Counter)
    for (state, city), n in counts.items():
        forms[state, without_accents(tidy_name(city))][tidy_name(city)] += n
    best = {k: min(c, key=lambda t: (-c[t], t.encode())) for k, c in forms.items()}
    expected = {(s, c, best[s, without_accents(tidy_name(c))], n) for (s, c), n in counts.items()}
    assert set(map(tuple, jobs.standardize_city_names(spark, folder).collect())) == expected
