from __future__ import annotations

import random
from itertools import combinations

from tessera.operators.cleaning import _shortened, near_names
from tessera.plans import listings as L
from tests.helpers import data_dir


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def _near(names: list[str | None]) -> set[tuple]:
    known = sorted({n for n in names if n}, key=str.encode)
    close = ((a, b) for a, b in combinations(known, 2) if abs(len(a) - len(b)) < 3)
    return {(a, b, e, names.count(a), names.count(b)) for a, b in close if (e := _edits(a, b)) <= 2}


def test_near_names_of_every_length(spark):
    rng = random.Random(5)
    names = [None, None, "", "a", "b", "ab", "xyz", "é", "Éa", " a", "a ", "a", "Oak Pan", "Oak Pen", "Oka Pan", "😀a", "aaaa", "aaaaaa"]
    for length in (2, 5, 20, 62, 63, 64, 65, 66, 67, 200):
        base = "".join(rng.choice("abcé ") for _ in range(length))
        for _ in range(12):  # copies with up to three random edits
            name = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(name) + 1)
                name[at : at + rng.randrange(2)] = rng.choice(["", "z", "é"])
            names.append("".join(name))
    got = near_names(spark.createDataFrame([(n,) for n in names], "name string"), "name").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _near(names)


def test_near_names_of_an_empty_table(spark):
    assert near_names(spark.createDataFrame([], "name string"), "name").count() == 0


def test_listing_name_typos(spark):
    folder = data_dir("sf0.001")
    names = [r.name for r in spark.read.parquet(f"{folder}/listings.parquet").select("name").collect()]
    assert {tuple(r) for r in L.listing_name_typos(spark, folder).collect()} == _near(names)


def test_only_spellings_of_several_names_are_compared(spark):
    names = [(1, "Oak Pan", 7), (2, "Oak Pen", 7), (3, "Teak Table", 10), (4, "Steel Lamp", 10)]
    found = _shortened(spark.createDataFrame(names, "_id long, _name string, _length int")).collect()
    assert len(found) == 14 and {r._id for r in found} == {1, 2}  # without "a" or "e", and at most one more letter
