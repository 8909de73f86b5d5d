"""Small helpers the corpus operators share: stored intermediate tables and Arrow batches of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmine.session import work_dir

#: Words are runs of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"


def stored(table: DataFrame, job: str) -> DataFrame:
    """Write ``table`` once to the shared checkpoint folder and read it back.

    Later steps then start from files every executor can reach: a lost executor costs its own tasks only,
    and a table that several steps read is computed once.
    """
    path = f"{work_dir(table.sparkSession, job)}/table"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def beside_documents(decisions: DataFrame) -> DataFrame:
    """``decisions``, a few numbers a document, ready to join with whole documents.

    Both sides are exchanged by document and the decisions looked up from memory, so texts are never sorted. The plan is
    the same for every number of documents.
    """
    return decisions.hint("shuffle_hash")


def map_batches(
    table: DataFrame,
    columns: list[str],
    schema: str,
    start: Callable[[], Callable[[dict[str, list]], dict[str, list]]],
    rows_per_step: int = 500,
    bytes_per_step: int = 8_000_000,
) -> DataFrame:
    """Send ``columns`` of every row through a Python function, a few hundred rows at a time (fewer if long).

    ``start`` runs once per task and returns the function, so that models and caches are built once. The
    function gets and returns lists by column name; other columns of ``table`` never leave the JVM.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            first = 0
            while first < batch.num_rows:
                rows = rows_per_step
                while rows > 1 and batch.slice(first, rows).nbytes > bytes_per_step:
                    rows //= 2
                yield to_batch(step(batch.slice(first, rows).to_pydict()), arrow_schema)
                first += rows

    arrow_schema = arrow_schema_of(schema)
    return table.select(*columns).mapInArrow(run, schema)


def arrow_schema_of(schema: str) -> pa.Schema:
    """The Arrow form of a Spark schema string."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    """Build one Arrow batch from lists or numpy arrays, in the order of ``schema``."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in schema], schema=schema)
