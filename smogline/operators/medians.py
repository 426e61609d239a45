"""Exact medians of many columns without gathering a column into one task.

Approach, per column:
1. One aggregation pass takes the count and a narrow approximate bracket around
   the middle rank (KLL sketches of bounded size, which every value enters).
2. A second pass groups the values inside each bracket by value, with one extra
   group counting the values below it, and brings at most ``max_collect`` groups
   to the driver. When the counts prove that the bracket holds the middle ranks,
   the median is read off; this is the usual case, two scans in all.
3. Otherwise a counting pass checks each bracket (widening it to [min, max] when
   it misses the middle ranks); once a bracket holds at most ``max_collect``
   values, its distinct values with counts are collected. Larger brackets are
   narrowed again with a sketch over the bracket rows only, or, when a sketch
   no longer narrows them, halved at a value until they are small enough.

All columns advance together, so every pass is one scan of the table.
"""

from __future__ import annotations

import struct

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size parameter of the sketches, between 8 and 65,535.
_ACCURACY = 16_384


def _margin(accuracy: int) -> float:
    """Twice the rank error, as a share of the values, that a sketch keeps to in 99 of 100 cases."""
    return 2 * 2.296 / accuracy**0.9021


def _quantiles(values: Column, ranks: list[float], accuracy: int) -> Column:
    """Approximate values at the given shares of the non-null values, exact at 0 and 1; NULL when there are none."""
    sketch = F.kll_sketch_agg_double(values.cast("double"), F.lit(accuracy))
    found = F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(float(r)) for r in ranks]))
    return F.when(F.count(values) > 0, found)


def _middle_ranks(n: int) -> tuple[int, int]:
    return (n - 1) // 2, n // 2


def exact_medians(
    df: DataFrame, columns: list[str], max_collect: int = 200_000, accuracy: int = _ACCURACY
) -> dict[str, float | None]:
    """Exact median per column over its non-null values (mean of the two middle values)."""
    accuracy = max(8, accuracy)
    margin = _margin(accuracy)
    first = df.agg(
        *[F.count(c).alias(f"n_{i}") for i, c in enumerate(columns)],
        *[
            _quantiles(F.col(c), [0.0, max(0.0, 0.5 - margin), min(1.0, 0.5 + margin), 1.0], accuracy).alias(f"q_{i}")
            for i, c in enumerate(columns)
        ],
    ).first()
    state: dict[int, dict] = {}
    result: dict[str, float | None] = {}
    for i, c in enumerate(columns):
        n = first[f"n_{i}"]
        if n == 0:
            result[c] = None
            continue
        q = first[f"q_{i}"]
        state[i] = {
            "n": n,
            "min": q[0],
            "lo": q[1],
            "hi": q[2],
            "max": q[3],
        }

    if state:
        grouped = _bracket_groups(df, columns, state, max_collect)
        if grouped is not None:
            for i, s in list(state.items()):
                below, values = grouped.get(i, (0, []))
                k_lo, k_hi = _middle_ranks(s["n"])
                if below <= k_lo and below + sum(c for _, c in values) >= k_hi + 1:
                    s["below"] = below
                    result[columns[i]] = _read_median(sorted(values), s)
                    del state[i]

    while state:
        # Count values below and inside each candidate bracket.
        counts = df.agg(
            *[
                F.count_if(F.col(columns[i]) < F.lit(s["lo"])).alias(f"b_{i}")
                for i, s in state.items()
            ],
            *[
                F.count_if(F.col(columns[i]).between(F.lit(s["lo"]), F.lit(s["hi"]))).alias(f"w_{i}")
                for i, s in state.items()
            ],
        ).first()
        for i, s in list(state.items()):
            k_lo, k_hi = _middle_ranks(s["n"])
            below, inside = counts[f"b_{i}"], counts[f"w_{i}"]
            if below <= k_lo and below + inside >= k_hi + 1:
                s["below"], s["inside"] = below, inside
            else:
                s["lo"], s["hi"], s["below"], s["inside"] = s["min"], s["max"], *s.get("outer", (0, s["n"]))
            if s["lo"] == s["hi"]:
                # Both middle ranks fall on one repeated value.
                result[columns[i]] = float(s["lo"])
                del state[i]
                continue
            if "previous" in s and s["inside"] >= s["previous"]:
                # The sketch made no progress.
                found = halve_bracket(df, columns[i], s, max_collect)
                if found is not None:
                    result[columns[i]] = found
                    del state[i]
                    continue
            s["previous"] = s["inside"]

        small = {i: s for i, s in state.items() if s["inside"] <= max_collect}
        if small:
            pairs = F.explode(
                F.array(
                    *[
                        F.when(
                            F.col(columns[i]).between(F.lit(s["lo"]), F.lit(s["hi"])),
                            F.struct(F.lit(i).alias("i"), F.col(columns[i]).alias("v")),
                        )
                        for i, s in small.items()
                    ]
                )
            ).alias("p")
            rows = (
                df.select(pairs)
                .where(F.col("p").isNotNull())
                .groupBy(F.col("p.i").alias("i"), F.col("p.v").alias("v"))
                .count()
                .collect()
            )
            values: dict[int, list[tuple[float, int]]] = {i: [] for i in small}
            for r in rows:
                values[r["i"]].append((r["v"], r["count"]))
            for i, s in small.items():
                result[columns[i]] = _read_median(sorted(values[i]), s)
                del state[i]

        if state:
            # Narrow the remaining brackets with a sketch over bracket rows only.
            narrowed = df.agg(
                *[
                    _quantiles(
                        F.when(F.col(columns[i]).between(F.lit(s["lo"]), F.lit(s["hi"])), F.col(columns[i])),
                        _relative_bracket(s, margin),
                        accuracy,
                    ).alias(f"q_{i}")
                    for i, s in state.items()
                ]
            ).first()
            for i, s in state.items():
                q = narrowed[f"q_{i}"]
                s["min"], s["max"], s["outer"] = s["lo"], s["hi"], (s["below"], s["inside"])
                s["lo"], s["hi"] = q[0], q[1]
    return result


def _halfway(lo: float, hi: float) -> float:
    """The double in the middle of all doubles from lo to hi, and below hi; 64 halvings part any two."""

    def place(x: float) -> int:
        n = struct.unpack("<q", struct.pack("<d", abs(x)))[0]
        return -n if x < 0 else n

    middle = (place(lo) + place(hi)) // 2
    size = struct.unpack("<d", struct.pack("<q", abs(middle)))[0]
    return -size if middle < 0 else size


def halve_bracket(df: DataFrame, column: str, s: dict, max_collect: int) -> float | None:
    """Halve a bracket that holds the middle ranks until it has at most ``max_collect`` values.

    Returns the median when a bracket of one repeated value remains or a cut falls
    between the two middle values, else None; ``s`` then describes the small bracket.
    """
    c = F.col(column)
    k_lo, k_hi = _middle_ranks(s["n"])
    while s["inside"] > max_collect and s["lo"] < s["hi"]:
        low = c <= F.lit(_halfway(s["lo"], s["hi"]))
        rows = df.where(c.between(F.lit(s["lo"]), F.lit(s["hi"])))
        count, last, first = rows.agg(F.count_if(low), F.max(F.when(low, c)), F.min(F.when(~low, c))).first()
        if k_hi < s["below"] + count:
            s["hi"], s["inside"] = last, count
        elif k_lo >= s["below"] + count:
            s["lo"], s["below"], s["inside"] = first, s["below"] + count, s["inside"] - count
        else:
            return (last + first) / 2.0
    return float(s["lo"]) if s["lo"] == s["hi"] else None


def _bracket_groups(df: DataFrame, columns: list[str], state: dict[int, dict], max_collect: int):
    """Per column: (values below the bracket, [(value, count)] inside it), or None if too many groups."""
    entries = []
    for i, s in state.items():
        c = F.col(columns[i])
        entries.append(
            F.when(c < F.lit(s["lo"]), F.struct(F.lit(i).alias("i"), F.lit(None).cast("double").alias("v")))
            .when(c <= F.lit(s["hi"]), F.struct(F.lit(i).alias("i"), c.cast("double").alias("v")))
        )
    rows = (
        df.select(F.explode(F.array(*entries)).alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy(F.col("p.i").alias("i"), F.col("p.v").alias("v"))
        .count()
        .limit(max_collect + 1)
        .collect()
    )
    if len(rows) > max_collect:
        return None
    out: dict[int, tuple[int, list]] = {}
    for r in rows:
        below, values = out.get(r["i"], (0, []))
        if r["v"] is None:
            below = r["count"]
        else:
            values.append((r["v"], r["count"]))
        out[r["i"]] = (below, values)
    return out


def _relative_bracket(s: dict, margin: float) -> list[float]:
    k_lo, k_hi = _middle_ranks(s["n"])
    inside = max(s["inside"], 1)
    lo = (k_lo - s["below"]) / inside
    hi = (k_hi - s["below"] + 1) / inside
    return [max(0.0, lo - margin), min(1.0, hi + margin)]


def _read_median(value_counts: list[tuple[float, int]], s: dict) -> float:
    k_lo, k_hi = _middle_ranks(s["n"])
    seen = s["below"]
    lo_value = hi_value = None
    for value, count in value_counts:
        if lo_value is None and seen + count > k_lo:
            lo_value = value
        if seen + count > k_hi:
            hi_value = value
            break
        seen += count
    return (lo_value + hi_value) / 2.0
