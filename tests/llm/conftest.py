"""Helpers for the corpus tests; every text they build is made up for the test."""

from __future__ import annotations

import pytest

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""

    def build(rows, extra: bool = False):
        full = [(r[0], r[1], *(r[2:] or ("en", "web")), len(r[1] or "")) for r in rows]
        table = spark.createDataFrame(full, DOCUMENT_SCHEMA)
        if extra:  # columns whose names the operators use themselves
            for name in ("size", "print", "path", "place", "kept", "component_id", "bucket", "share", "copies"):
                table = table.selectExpr("*", f"'x' as {name}")
        return table

    return build
