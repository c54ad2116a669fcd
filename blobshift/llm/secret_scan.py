"""Finding secrets in texts: known forms by pattern, unknown ones by the entropy of their characters.

Keys and tokens are random, so their characters are spread more evenly than
those of words. A window slides over every long run of characters that keys are
made of, and the Shannon entropy inside it is kept up to date from the counts of
the character that enters and the one that leaves.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from math import log2

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Known forms: a value given to a telling name, cloud access keys, long hexadecimal numbers.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6

#: The kinds of secrets, in the order in which those that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")

#: Characters in a window, and runs long enough to hold one.
WINDOW = 20
CANDIDATE = re.compile(r"[0-9A-Za-z+/=_-]{20,}")

#: Classes of characters and the bits a character that a window of random ones reaches, with room for chance.
CLASSES = (
    (re.compile(r"[0-9a-f]{20,}"), 3.0),
    (re.compile(r"[0-9A-F]{20,}"), 3.0),
    (re.compile(r"[0-9A-Za-z+/=_-]{20,}"), 3.7),
)

#: Runs that are no secrets, however mixed: words and numbers one by one or joined, UUIDs, placeholders and alphabets.
ALLOWED = (
    r"(?:[A-Za-z]+|[0-9]+)(?:[-+/=_]+(?:[A-Za-z]+|[0-9]+))*[-+/=_]*",
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?i:.*(?:example|placeholder|abcdefgh|01234567).*)",
)

#: n * log2(n) in millionths; whole numbers keep the running sum exact.
WEIGHT = [0, *(round(n * log2(n) * 1e6) for n in range(1, WINDOW + 2))]

SPANS = "array<struct<kind: string, start: int, stop: int>>"


def mixed_stretches(run: str, least: float) -> list[list[int]]:
    """The stretches of ``run`` covered by windows with at least ``least`` bits a character.

    The entropy of a window is log2(WINDOW) less the sum of n * log2(n) over
    its characters' counts, divided by WINDOW. One step changes two counts.
    """
    most = WINDOW * (log2(WINDOW) - least) * 1e6
    counts, weight, stretches = Counter(), 0, []
    for stop, new in enumerate(run, 1):
        counts[new] += 1
        weight += WEIGHT[counts[new]] - WEIGHT[counts[new] - 1]
        if stop > WINDOW:
            old = run[stop - WINDOW - 1]
            counts[old] -= 1
            weight += WEIGHT[counts[old]] - WEIGHT[counts[old] + 1]
        if stop >= WINDOW and weight <= most:
            if stretches and stop - WINDOW <= stretches[-1][1]:
                stretches[-1][1] = stop
            else:
                stretches.append([stop - WINDOW, stop])
    return stretches


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """Secrets of the known forms as (kind, start, stop); those of one kind don't overlap."""
    return [
        *(("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE),
        *(("access", *m.span()) for m in ACCESS.finditer(text)),
        *(("hex", *m.span()) for m in HEX.finditer(text)),
    ]


def mixed_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int]]:
    """Stretches of high entropy, joined where those of several classes meet."""
    found = []
    for candidate in CANDIDATE.finditer(text):
        if allowed.fullmatch(candidate[0]):
            continue
        for pattern, least in CLASSES:
            for run in pattern.finditer(text, *candidate.span()):
                found += [(run.start() + a, run.start() + b) for a, b in mixed_stretches(run[0], least)]
    joined = []
    for start, stop in sorted(found):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(stop, joined[-1][1]))
        else:
            joined.append((start, stop))
    return joined


def secrets(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """The secrets in ``text``: kind, start and stop in code points, by start and then in the order of ``KINDS``.

    Known forms are always listed. Other candidates are added as ``entropy``,
    unless a secret of a known form covers them or the whole run matches one of
    the patterns in ``allowed``. Whole texts are searched, so a text of any
    length is fine; a null or empty one holds no secrets.
    """
    harmless = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)", re.DOTALL)

    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([find(t) if t else [] for t in texts], dtype=object)

    def find(whole: str) -> list[dict]:
        known = sorted(known_secrets(whole), key=lambda s: s[1])
        starts, reach = [s[1] for s in known], [0, *accumulate((s[2] for s in known), max)]
        more = [("entropy", a, b) for a, b in mixed_secrets(whole, harmless) if reach[bisect_right(starts, a)] < b]
        spans = sorted(known + more, key=lambda s: (s[1], KINDS.index(s[0])))
        return [{"kind": kind, "start": start, "stop": stop} for kind, start, stop in spans]

    return F.pandas_udf(scan, SPANS)(F.coalesce(text, F.lit("")))
