"""One name per place, against a plain version over made-up spellings."""

from __future__ import annotations

import tempfile
from collections import Counter

from orderpulse.operators.places import standardise_locations

SPELLINGS = (
    ["North Dock"] * 3 + ["north dock"] * 2 + [" north dock ", "NORTH DOCK\n"] + ["Café", "Cafe", "CAFÉ　", "café"]
    + ["Straße", "STRASSE", "strasse", "strasse "] + ["ΟΔΟΣ", "οδος", "Οδός"] + ["two  words", "two words", "", " ", None]
)


def test_places_take_their_most_common_name(spark):
    orders = spark.createDataFrame(list(enumerate(SPELLINGS)), "order_id long, location string")
    counts = Counter(s.strip() for s in SPELLINGS if s is not None)
    best = {}
    for name in sorted(counts, key=lambda s: (-counts[s], s)):
        best.setdefault(name.casefold(), name)
    expected = {(i, None if s is None else best[s.strip().casefold()]) for i, s in enumerate(SPELLINGS)}
    once = standardise_locations(orders, tempfile.mkdtemp(prefix="places-"))
    assert sorted(map(tuple, once.collect())) == sorted(expected)
    again = standardise_locations(once, tempfile.mkdtemp(prefix="places-"))
    assert sorted(map(tuple, again.collect())) == sorted(expected)
