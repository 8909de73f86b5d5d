"""Items of many baskets as bits: one row an item, one bit a basket, so that a few operations compare thousands of baskets."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd


def pack(places: Iterable[np.ndarray], baskets: int) -> np.ndarray:
    """A row of 64-bit words for each item, with the bits at the places of the baskets that hold it."""
    rows = []
    for held_at in places:
        bits = np.zeros(-(-baskets // 64) * 64, bool)
        bits[held_at] = True
        rows.append(np.packbits(bits).view(np.uint64))
    return np.stack(rows)


def itemsets_from(names: np.ndarray, bits: np.ndarray, least: int, start: tuple = ()) -> Iterable[tuple]:
    """Every itemset that ``least`` baskets hold and that begins with ``start``; ``bits`` are the baskets with ``start`` and each name."""
    for i, name in enumerate(names):
        yield (*start, name)
        both = bits[i + 1 :] & bits[i]
        enough = np.bitwise_count(both).sum(axis=1) >= least
        if enough.any():
            yield from itemsets_from(names[i + 1 :][enough], both[enough], least, (*start, name))


def count_itemsets(names: Iterable, bits: np.ndarray, itemsets: Iterable) -> list[int]:
    """How many baskets hold each itemset."""
    row_of = {name: row for row, name in enumerate(names)}
    return [
        int(np.bitwise_count(np.bitwise_and.reduce(bits[[row_of[i] for i in items]])).sum()) if all(i in row_of for i in items) else 0
        for items in itemsets
    ]


def suggestions(baskets: pd.Series, rules: pd.DataFrame) -> pd.DataFrame:
    """``place, level, consequents``: what ``rules(antecedent, level, consequents)`` suggest to the basket at each place.

    An item comes once a basket, at the highest level of the rules that suggest it, and not if the basket holds it.
    """
    items = baskets.explode().dropna()
    at = {name: places.to_numpy() for name, places in items.groupby(items).groups.items()}
    codes = np.array(sorted(set().union(*rules["consequents"])), object)
    names = sorted(set(codes).union(*rules["antecedent"]))
    bits = dict(zip(names, pack((at.get(name, np.array([], int)) for name in names), len(baskets))))
    row_of = {code: row for row, code in enumerate(codes)}
    taken = np.stack([bits[code] for code in codes])
    found = []
    for level, of_level in sorted(rules.groupby("level"), key=lambda part: -part[0]):
        fired = np.zeros_like(taken)
        for antecedent, consequents in zip(of_level["antecedent"], of_level["consequents"]):
            fired[[row_of[code] for code in consequents]] |= np.bitwise_and.reduce([bits[item] for item in antecedent])
        fired &= ~taken
        taken |= fired
        place, code = np.nonzero(np.unpackbits(fired.view(np.uint8), axis=1, count=len(baskets)).T)
        places, starts = np.unique(place, return_index=True)
        # Without a type, a column without rows would hold numbers.
        lists = pd.Series(np.split(codes[code], starts[1:]) if len(places) else [], dtype=object)
        found.append(pd.DataFrame({"place": places, "level": level, "consequents": lists}))
    return pd.concat(found, ignore_index=True)
