"""Cancelled purchases and customer scores against SQL."""

from __future__ import annotations

import pytest
from compare import assert_matches

from sparkmine.plans import customers, customers_sql, violations

CASES = [
    (customers.cancelled_line_matches, customers_sql.CANCELLED_LINE_MATCHES),
    (customers.customer_rfm_scores, customers_sql.CUSTOMER_RFM_SCORES),
    (violations.violations_from_csv, "SELECT * FROM violations"),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_matches(job(spark, root), root, sql, digits=6)
