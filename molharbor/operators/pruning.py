"""Build pushdown predicates that let scans skip data from unrelated feed files."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molharbor.functions import paths

MAX_RANGES = 16

# Path depth of a daily directory. Deeper paths are grouped under that directory.
_DIRECTORY_DEPTH = 4


def build_path_range_filter(files_df: DataFrame) -> Column:
    """Build a predicate matching every ``file_path`` in ``files_df``, with few false positives.

    Unlike a join, range predicates can be pushed down and checked against Parquet statistics. The
    ranges are derived from the paths themselves, since a manifest may reference files from any
    other day. One range is collected per daily or archive directory, and adjacent ones are merged.
    """
    directory = F.substring_index(paths.dir_path("file_path"), "/", _DIRECTORY_DEPTH)
    bounds = (
        files_df.groupBy(directory)
        .agg(F.min("file_path"), F.max("file_path"))
        .collect()
    )
    bounds = sorted((lower, upper) for _, lower, upper in bounds if lower is not None)
    step = max(1, math.ceil(len(bounds) / MAX_RANGES))
    predicates = [
        F.col("file_path").between(
            bounds[i][0], max(upper for _, upper in bounds[i : i + step])
        )
        for i in range(0, len(bounds), step)
    ]
    return reduce(or_, predicates) if predicates else F.lit(False)
