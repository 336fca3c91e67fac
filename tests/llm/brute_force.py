"""Plain versions of operators, for the small inputs of the tests."""

from __future__ import annotations

import hashlib
import re

STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
FULL = {"u": "user", "a": "assistant"}


def ordered(turns):
    """(turn, role, text) in the order in which a conversation is judged."""
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, hashlib.md5(f"{len(t[1])}:{t[1]}{t[2]}".encode()).hexdigest()))


def repair(turns):
    """Faults and cheapest repair of (turn, role, text) rows, by trying every edit of one turn after another."""
    rows = ordered(turns)
    best, seen, count = {0: (0, "", [])}, set(), dict.fromkeys(["blank", "duplicate", "truncated"], 0)

    def inserted(best):
        for _ in range(4):
            for p, (cost, audit, left) in list(best.items()):
                for initial, role in FULL.items():
                    if p in STEPS[initial]:
                        new = (cost + 5, audit + "I", left + [(role, "")])
                        best[STEPS[initial][p]] = min(new, best.get(STEPS[initial][p], new), key=lambda x: x[:2])
        return best

    for _, role, text in rows:
        marks = re.findall(r"[^\x20\x09-\x0d]", text)
        fault = "blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            count[fault] += 1
        new = {}
        for p, (cost, audit, left) in inserted(best).items():
            ways = [(p, 2, "D", [])]
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                ways += [(STEPS[role[:1]][p], more, "K", [(role, text)])] if p in STEPS.get(role[:1], {}) else []
                ways += [(STEPS[i][p], more + 1, "R", [(full, text)]) for i, full in FULL.items() if p in STEPS[i]]
            for q, price, edit, kept in ways:
                way = (cost + price, audit + edit, left + kept)
                new[q] = min(way, new.get(q, way), key=lambda x: x[:2])
        best = new
    cost, audit, left = min((v for q, v in inserted(best).items() if q in (0, 3)), key=lambda x: x[:2])
    numbers = [t for t, *_ in rows if t is not None]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **count,
        "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "cost": cost,
        "audit": audit,
        "left": left,
    }


def runs(words):
    """(start, length, period) of all periodic runs of at least 24 words and three periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(24, 3 * period) and i > start:
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)
