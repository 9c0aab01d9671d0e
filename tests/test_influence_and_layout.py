"""Film scores against plain Python, and what a filter has to read of a table ordered by two columns.  Rows are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from helpers import table

from reelstar.operators.store import WarehouseStore
from reelstar.plans.facts import RentalBase
from reelstar.plans.influence import film_influence, next_films
from reelstar.plans.maintenance import cluster_by_all
from reelstar.session import ensure_checkpoint_dir, new_work_dir


@pytest.fixture(scope="module")
def rentals():
    """Five customers, one of them very busy; copies 1 to 12 hold films 1 to 6, copy 13 has no film."""
    rng = random.Random(3)
    start, out = dt.datetime(2024, 1, 1), []
    for number in range(400):
        day = start + dt.timedelta(days=rng.choice([rng.randrange(20), rng.randrange(500)]))
        out.append({"rental_id": number, "rental_date": day, "last_update": day, "inventory_id": rng.choice([1, 1, 2, *range(3, 15)]),
                    "customer_id": rng.choice([1, 1, 1, 2, 3, 4, None])})
    return [*out, {"rental_id": 900, "last_update": start, "inventory_id": 1, "customer_id": 2}]


def links_of(spark, rentals):
    copies = [{"inventory_id": i, "film_id": (i + 1) // 2 if i < 13 else None} for i in range(1, 14)]
    names = ["renter", "address", "city", "staff", "film", "payment"]
    src = SimpleNamespace(spark=spark, rental=table(spark, "rental", rentals), inventory=table(spark, "inventory", copies),
                          **{n: table(spark, n, []) for n in names})
    return next_films(RentalBase(src))


def test_next_films_are_those_of_each_customers_next_rental(spark, rentals):
    lists = defaultdict(list)
    for r in sorted(rentals, key=lambda r: (r.get("rental_date") or dt.datetime.max, r["rental_id"])):
        if r["customer_id"] and r.get("rental_date") and r["inventory_id"] < 13:
            lists[r["customer_id"]].append((r["inventory_id"] + 1) // 2)
    want = Counter((a, b) for films in lists.values() for a, b in zip(films, films[1:]) if a != b)
    assert {(r.film_id, r.next_film_id): r.times for r in links_of(spark, rentals).collect()} == want


def test_scores_match_a_long_plain_iteration(spark):
    ensure_checkpoint_dir(spark)
    links = {(1, 2): 3, (1, 3): 1, (2, 3): 2, (3, 1): 1, (4, 1): 5, (5, 4): 1}  # nobody comes to film 5 from another one
    found = {r.film_id: r for r in film_influence(
        spark.createDataFrame([(*k, n) for k, n in links.items()], "film_id long, next_film_id long, times long"),
        tolerance=1e-9).collect()}
    scores = dict.fromkeys(range(1, 6), 1.0)
    total = Counter()
    for (_, after), n in links.items():
        total[after] += n
    for _ in range(500):
        spare = sum(s for f, s in scores.items() if not total[f]) / 5
        scores = {f: 0.15 + 0.85 * (spare + sum(scores[b] * n / total[b] for (a, b), n in links.items() if a == f)) for f in scores}
    assert {f: r.score for f, r in found.items()} == pytest.approx(scores, abs=1e-6)
    assert sum(r.score for r in found.values()) == pytest.approx(5)
    assert {f: r.led_to for f, r in found.items()} == {1: 4, 2: 2, 3: 1, 4: 5, 5: 1}


def test_no_rentals_rank_no_films(spark):
    ensure_checkpoint_dir(spark)
    assert film_influence(links_of(spark, [])).collect() == []


def test_filters_on_either_column_skip_most_files(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(minutes=rng.randrange(500_000)), None if i % 97 == 0 else 7 if i % 5 == 0 else rng.randrange(3000))
            for i in range(20_000)]
    store = WarehouseStore(spark, new_work_dir(spark, "layout"))
    df = spark.createDataFrame(rows, "id long, day timestamp_ntz, customer long")
    laid = cluster_by_all(store, "t", df, ["day", "customer"], "id", partitions=64)
    assert Counter(map(tuple, laid.collect())) == Counter(rows)
    files = defaultdict(list)
    for r in laid.selectExpr("_metadata.file_name AS f", "day", "customer").where("customer IS NOT NULL").collect():
        files[r.f].append((r.day, r.customer))
    spans = [(min(d for d, _ in v), max(d for d, _ in v), min(c for _, c in v), max(c for _, c in v)) for v in files.values()]
    day = start + dt.timedelta(days=100)
    by_day = sum(a <= day <= b for a, b, _, _ in spans)
    by_customer = sum(a <= 2000 <= b for _, _, a, b in spans)
    both = sum(a <= day <= b and c <= 2000 <= d for a, b, c, d in spans)
    assert len(spans) > 50 and by_day <= 20 and by_customer <= 20 and both <= 5


def test_empty_and_constant_tables_keep_their_rows(spark):
    store = WarehouseStore(spark, new_work_dir(spark, "layout"))
    for name, rows in {"none": [], "same": [(1, None, 3.0)] * 4}.items():
        df = spark.createDataFrame(rows, "id long, a long, b double")
        assert [tuple(r) for r in cluster_by_all(store, name, df, ["a", "b"], "id").collect()] == rows
