"""Agreement metrics for comparing two labellings of the same rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def adjusted_rand_index(
    df: DataFrame, first_col: str, second_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``nb_rows``, ``nb_changed`` and ``ari`` (Hubert and Arabie, 1985) for each group.

    The index is 1 for clusterings that are identical up to relabelling, about 0 for independent
    ones, and 1 where it is undefined. Pair counts come from the contingency table, so pairs are
    never enumerated, and use decimals to avoid overflow on billions of rows.
    """
    a, b = f"`{first_col}`", f"`{second_col}`"
    margins = {
        "both": (a, b),
        "first": (a, "null"),
        "second": ("null", b),
        "all": ("null", "null"),
    }
    cells_sql = ", ".join(
        f"struct('{m}' margin, {x} a, {y} b)" for m, (x, y) in margins.items()
    )
    pair_count_sql = "coalesce(sum(cast(n as decimal(18, 0)) * (n - 1)) filter (where margin = '{0}'), 0)"
    expected_sql = "double(in_first) * double(in_second) / double(in_all)"
    return (
        df.groupBy(*group_cols, first_col, second_col)
        .count()
        .select(*group_cols, "count", expr(f"inline(array({cells_sql}))"))
        .groupBy(*group_cols, "margin", "a", "b")
        .agg(F.sum("count").alias("n"))
        .groupBy(*group_cols)
        .agg(
            expr("coalesce(sum(n) filter (where margin = 'all'), 0) as nb_rows"),
            expr("coalesce(sum(n) filter (where a != b), 0) as nb_changed"),
            *(
                expr(f"{pair_count_sql.format(margin)} as in_{margin}")
                for margin in margins
            ),
        )
        .select(
            *group_cols,
            "nb_rows",
            "nb_changed",
            expr(
                "if(in_first = in_second and in_first in (0, in_all), 1D,"
                f" (in_both - {expected_sql}) / (double(in_first + in_second) / 2 - {expected_sql})) as ari"
            ),
        )
    )
