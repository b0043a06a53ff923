"""Plain-Python versions of jobs without reference SQL, for tests."""

from __future__ import annotations

import datetime

import pandas as pd

EPOCH = datetime.datetime(1970, 1, 1)


def to_epoch(text: str) -> int:
    return int((datetime.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ") - EPOCH).total_seconds())


def resplit(changes: pd.DataFrame, start: datetime.datetime, end: datetime.datetime, limit: int = 500, step: int = 3600):
    """Ranges after repeated halving, by direct recursion over the rows."""
    lo_s, hi_s = int((start - EPOCH).total_seconds()), int((end - EPOCH).total_seconds())
    t = changes["timestamp"].map(to_epoch)
    pts = pd.DataFrame({"k": changes["rcid"], "t": t}).drop_duplicates()
    pts = pts[(pts.t >= lo_s) & (pts.t < hi_s)].sort_values("t")
    out = []

    def rec(lo, hi, sub):
        n = sub.k.nunique()
        if n > limit and hi - lo > 1:
            mid = lo + (hi - lo) // 2
            rec(lo, mid, sub[sub.t < mid])
            rec(mid, hi, sub[sub.t >= mid])
        else:
            out.append((EPOCH + datetime.timedelta(seconds=lo), EPOCH + datetime.timedelta(seconds=hi), n))

    lo = lo_s
    while lo < hi_s:
        hi = min(lo + step, hi_s)
        rec(lo, hi, pts[(pts.t >= lo) & (pts.t < hi)])
        lo = hi
    return out


def chain_roots(changes: pd.DataFrame):
    """Root and depth per revision by following parent links one at a time."""
    rows = changes[changes.revid > 0]
    cand = {}
    for revid, old in zip(rows.revid, rows.old_revid):
        cur = cand.setdefault(int(revid), None)
        if old is not None and not pd.isna(old) and old > 0:
            cand[int(revid)] = int(old) if cur is None else min(cur, int(old))
    parent = {n: (p if p in cand else None) for n, p in cand.items()}
    out = {}
    for node in parent:
        seen, cur, depth = {node}, node, 0
        while parent[cur] is not None:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                cur, depth = None, None
                break
            seen.add(cur)
        out[node] = (cur, depth)
    return out
