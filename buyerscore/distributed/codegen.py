"""Whole-stage codegen workaround for long chains of projections."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def break_codegen_method(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the data.

    Spark fuses adjacent projections into one Java method, and the JVM does not JIT-compile methods
    over 8000 bytes. The fused scorecard is twice that size and runs three times slower. Observing
    a row count ends the codegen stage without a shuffle or a change of partitioning.
    """
    return df.observe(f"rows_{uuid.uuid4().hex}", F.expr("count(*) AS rows"))
