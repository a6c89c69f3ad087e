"""Text reduced to what readers take as the same name.

Spark has no full Unicode case folding (``ß`` as ``ss``), so this one step runs in
Python, over Arrow batches; apply it to distinct texts rather than to all rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellspark.functions.text import collapse_space


@F.pandas_udf(T.StringType())
def _casefold(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: t.casefold() if isinstance(t, str) else None)


def fold_text(text: Column) -> Column:
    """Case-folded text with white-space runs collapsed and outer white space removed."""
    return collapse_space(_casefold(text))
