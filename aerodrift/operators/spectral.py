"""Spectra and wavelet bands per group, computed in Arrow-batched pandas tasks.

A DFT or a filter bank needs all of a group's values in order, so these run
as grouped pandas functions: Spark shuffles samples by group key, and each
task transforms one flight or session with NumPy.  Groups are flights or
sessions, whose length is bounded by how long an aircraft operates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from aerodrift.functions.shipping import ship_by_value

ship_by_value(__name__)

# Daubechies-4 low-pass decomposition filter (Daubechies, Ten Lectures on
# Wavelets, 1992), in the order applied by `_dwt_level`.
DB4_LOW = np.array([
    -0.010597401785069032, 0.0328830116668852, 0.030841381835560764, -0.18703481171909309,
    -0.027983769416859854, 0.6308807679298589, 0.7148465705529157, 0.2303778133088965,
])
# Matching high-pass filter: hi[j] = (-1)^(j+1) * lo[7-j].
DB4_HIGH = np.array([(-1) ** (j + 1) * DB4_LOW[7 - j] for j in range(8)])


def _key_types(df: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)


def _ordered_values(pdf: pd.DataFrame, order_col: str, value_col: str) -> np.ndarray:
    return pdf.sort_values(order_col)[value_col].to_numpy(dtype=float)


def amplitude_spectrum(df: DataFrame, keys: list[str], order_col: str = "row_idx",
                       value_col: str = "value") -> DataFrame:
    """|X_k| of the unnormalised DFT for bins 0..n div 2 - 1, frequency k/n."""
    schema = f"{_key_types(df, keys)}, bin int, frequency double, amplitude double"

    def spectrum(pdf: pd.DataFrame) -> pd.DataFrame:
        x = _ordered_values(pdf, order_col, value_col)
        n = len(x)
        bins = np.arange(n // 2)
        amp = np.abs(np.fft.rfft(x))[: n // 2] if n else np.array([])
        out = pd.DataFrame({"bin": bins.astype("int32"), "frequency": bins / max(n, 1),
                            "amplitude": amp})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[keys + ["bin", "frequency", "amplitude"]]

    return df.select(*keys, order_col, value_col).groupBy(*keys).applyInPandas(spectrum, schema)


def _round_significant(a: np.ndarray, digits: int = 9) -> np.ndarray:
    out = a.copy()
    nz = a != 0
    mag = np.floor(np.log10(np.abs(a[nz])))
    scale = 10.0 ** (digits - 1 - mag)
    out[nz] = np.round(a[nz] * scale) / scale
    return out


def dominant_bin_of(x: np.ndarray) -> int | None:
    """Bin in 1..n div 2 - 1 with the largest magnitude; lowest wins ties."""
    n = len(x)
    if n // 2 - 1 < 1:
        return None
    amp = _round_significant(np.abs(np.fft.rfft(x))[1: n // 2])
    return int(np.argmax(amp)) + 1


def dominant_frequency(df: DataFrame, keys: list[str], order_col: str = "row_idx",
                       value_col: str = "value") -> DataFrame:
    """One row per group: dominant_bin, NULL when the group has under 4 values."""
    schema = f"{_key_types(df, keys)}, dominant_bin int"

    def dominant(pdf: pd.DataFrame) -> pd.DataFrame:
        b = dominant_bin_of(_ordered_values(pdf, order_col, value_col))
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row["dominant_bin"] = pd.array([b], dtype="Int32")
        return pd.DataFrame(row)

    return df.select(*keys, order_col, value_col).groupBy(*keys).applyInPandas(dominant, schema)


def _symmetric_index(t: np.ndarray, m: int) -> np.ndarray:
    r = np.mod(t, 2 * m)
    return np.where(r < m, r, 2 * m - 1 - r)


def _dwt_level(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    m = len(x)
    count = (m + 7) // 2
    i = np.arange(count)[:, None]
    j = np.arange(8)[None, :]
    window = x[_symmetric_index(2 * i + 1 - j, m)]
    return window @ DB4_LOW, window @ DB4_HIGH


def wavedec(x: np.ndarray, level: int | None = None) -> list[tuple[str, int, np.ndarray]]:
    """Multilevel db4 decomposition: [('a', L, cA_L), ('d', L, cD_L), ..., ('d', 1, cD_1)]."""
    n = len(x)
    if level is None:
        level = max(0, int(np.floor(np.log2(n / 7)))) if n else 0
    bands = []
    a = x
    for lev in range(1, level + 1):
        a, d = _dwt_level(a)
        bands.append(("d", lev, d))
    bands.append(("a", level, a))
    return bands[::-1]


def wavelet_decompose(df: DataFrame, keys: list[str], order_col: str = "row_idx",
                      value_col: str = "value", level: int | None = None) -> DataFrame:
    """One row per coefficient: band ('a' or 'd'), level (1 = finest), pos, coef."""
    schema = f"{_key_types(df, keys)}, band string, level int, pos int, coef double"

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        x = _ordered_values(pdf, order_col, value_col)
        parts = []
        for band, lev, c in wavedec(x, level):
            parts.append(pd.DataFrame({"band": band, "level": np.int32(lev),
                                       "pos": np.arange(len(c), dtype="int32"), "coef": c}))
        out = pd.concat(parts, ignore_index=True)
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[keys + ["band", "level", "pos", "coef"]]

    return df.select(*keys, order_col, value_col).groupBy(*keys).applyInPandas(decompose, schema)

