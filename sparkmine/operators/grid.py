"""Places on a square grid, and squares that stand out together with their neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = ["cell_row", "cell_col"]


def cell_number(degrees: Column | str, millionths: int) -> Column:
    """Number of the square that a latitude or longitude is in, for squares of so many millionths of a degree."""
    whole = F.round(F.col(degrees) * 1_000_000 if isinstance(degrees, str) else degrees * 1_000_000).cast("bigint")
    return F.floor(whole / millionths).cast("int")


def neighbourhood_scores(cells: DataFrame, value: str) -> DataFrame:
    """``cells (cell_row, cell_col, value)`` with ``z_score``, by how much each square's neighbourhood is above chance.

    The score is the Getis-Ord statistic of a square and its neighbours, as far as they are in ``cells``. It is missing if
    all squares are alike or there is only one neighbourhood. Every square adds its value to nine others, so the work grows
    with the number of squares only.
    """
    number = F.col(value).cast("decimal(38,0)")
    n, total, squares = cells.agg(F.count("*"), F.sum(number), F.sum(number * number)).first()
    near = F.array(*[F.struct(F.lit(i).alias("down"), F.lit(j).alias("right")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    around = (
        cells.select(*CELL, value, F.inline(near))
        .groupBy((F.col("cell_row") + F.col("down")).alias("cell_row"), (F.col("cell_col") + F.col("right")).alias("cell_col"))
        .agg(F.count("*").alias("k"), F.sum(value).alias("t"))
    )
    if n < 2:
        return cells.withColumn("z_score", F.lit(None).cast("double"))
    mean, spread = float(total) / n, float(n * int(squares) - int(total) ** 2) ** 0.5 / n
    k = F.col("k").cast("double")
    divisor = F.lit(spread) * F.sqrt((n * k - k * k) / (n - 1))
    return cells.join(around, CELL).select(*CELL, value, F.try_divide(F.col("t") - k * mean, divisor).alias("z_score"))
