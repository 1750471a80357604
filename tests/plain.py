"""The measure in plain Python, for checking jobs on small corpora."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log, sqrt


def weights_of(instances):
    """{(path, slot, word): weight} from (path, slot_x, x, slot_y, y, n) rows, repeats included."""
    seen = [(p, slot, word, n, x, y) for p, sx, x, sy, y, n in instances for slot, word in ((sx, x), (sy, y))]
    slots, paths, words, best = Counter(), Counter(), Counter(), {}
    for _, slot, _, n, _, _ in seen:
        slots[slot] += n
    for p, slot, word, n, _, _ in set(seen):
        paths[p, slot] += n
        words[slot, word] += n
    for p, slot, word, n, _, _ in set(seen):
        weight = log((n + slots[slot]) / (paths[p, slot] + words[slot, word]))
        best[p, slot, word] = max(weight, best.get((p, slot, word), weight))
    return best


def features_of(instances):
    """{path: {(side, word): weight}}."""
    features = defaultdict(dict)
    for (path, slot, word), weight in weights_of(instances).items():
        key = ("X" if slot.startswith("N") else "Y", word)
        features[path][key] = max(weight, features[path].get(key, weight))
    return features


def score(features, one, other):
    """(sim_x, sim_y, score) of two paths; None where undefined."""
    a, b = features.get(one, {}), features.get(other, {})
    sims = []
    for side in "XY":
        total = sum(w for (s, _), w in [*a.items(), *b.items()] if s == side)
        shared = sum(a[key] + b[key] for key in a if key in b and key[0] == side)
        sims.append(shared / total if total else None)
    product = None if None in sims else sims[0] * sims[1]
    return *sims, sqrt(product) if product is not None and product >= 0 else None
