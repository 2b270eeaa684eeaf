"""Plain-Python versions of rules that several test files compare with."""

from signalfold.operators.chords import MODIFIERS


def brute_rate(points, t, w):
    inside = [(s, v) for s, v in points if t - w < s <= t]
    if len(inside) < 2:
        return None
    inc = inside[-1][1] - inside[0][1] + sum(a[1] for a, b in zip(inside, inside[1:]) if b[1] < a[1])
    span = inside[-1][0] - inside[0][0]
    gap = span / (len(inside) - 1)
    head, tail = inside[0][0] - (t - w), t - inside[-1][0]
    head = gap / 2 if head >= 1.1 * gap else head
    tail = gap / 2 if tail >= 1.1 * gap else tail
    if inc > 0 and inside[0][1] >= 0:
        head = min(head, span * inside[0][1] / inc)
    return inc * (span + head + tail) / span / w


def brute_chords(events):
    out = []
    by_device = {}
    for e in sorted(set(events), key=lambda e: (e[0], e[1], 0 if e[3] == "press" else 1, e[2])):
        by_device.setdefault(e[0], []).append(e)
    for device, evs in by_device.items():
        held = set()
        for _, ts, key, action in evs:
            if key in MODIFIERS:
                if action == "press":
                    held.add(key)
                else:
                    held.discard(key)
            elif action == "press":
                out.append((device, ts, "+".join(sorted(held) + [key])))
    return sorted(out)
