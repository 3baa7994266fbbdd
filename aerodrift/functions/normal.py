"""The standard normal distribution as JVM-side column expressions.

Spark has no erf, so Phi is evaluated with Marsaglia's series
Phi(z) = 1/2 + phi(z) * (z + z^3/3 + z^5/(3*5) + ...)
(G. Marsaglia, "Evaluating the Normal Distribution", J. Stat. Softw. 2004),
written as one higher-order `aggregate` over a fixed term count.  Arguments
are clamped to [-10, 10], where Phi is 0 or 1 to double precision.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_TERMS = 250
CLAMP = 10.0


def normal_pdf(z: Column) -> Column:
    return F.exp(-(z * z) / 2) / math.sqrt(2 * math.pi)


def normal_cdf(z: Column) -> Column:
    zc = F.greatest(F.lit(-CLAMP), F.least(F.lit(CLAMP), z))
    z2 = zc * zc

    def step(acc, k):
        t = acc["t"] * z2 / (2 * k + 1)
        return F.struct(t.alias("t"), (acc["s"] + t).alias("s"))

    series = F.aggregate(F.sequence(F.lit(1), F.lit(SERIES_TERMS)),
                         F.struct(zc.alias("t"), zc.alias("s")), step, lambda acc: acc["s"])
    return F.lit(0.5) + normal_pdf(zc) * series
