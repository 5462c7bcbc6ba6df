"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from registrum import estimates
from registrum.estimates.sketches import estimate_examined_students
from registrum.sources.store import Store
from tests.support import DAY, rows, sql_rows, write_export

DATA_SETS = ["sample_dir", "untidy_dir", "empty_dir", "varied_dir"]


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    """Write data whose student, course and price cardinalities force the sketches to approximate."""
    heavy_hitters = [1] * 20_000 + [2] * 300 + [3] * 239
    courses = heavy_hitters + list(range(10, 10 + 60_000 - len(heavy_hitters)))
    return write_export(
        tmp_path_factory.mktemp("varied"),
        exam_grade=[
            {
                "course_id": c,
                "student_user_id": i % 40_001,
                "exam_date": DAY.replace(month=1 + i % 3),
            }
            for i, c in enumerate(courses)
        ],
        payment=[
            {"price": Decimal(i * 7919 % 30_011).scaleb(-2)} for i in range(30_000)
        ],
    )


@pytest.mark.parametrize("data", DATA_SETS)
def test_approx_distinct_students_within_error_bounds(request, spark, out_dir, data):
    data_dir = request.getfixturevalue(data)
    exact = sql_rows(
        data_dir,
        """SELECT area, coalesce(period, 'all'), count(*), count(DISTINCT student_user_id)
        FROM (
            SELECT *, coalesce(direction, '—') AS area, strftime(exam_date, '%Y-%m') AS period
            FROM exam_grade LEFT JOIN course USING (course_id)
        )
        GROUP BY GROUPING SETS ((area, period), (area)) ORDER BY ALL""",
    )
    actual = rows(estimates.approx_examined_students(spark, data_dir, out_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )

    merged_df = estimate_examined_students(Store(spark, out_dir), "0000-01", "9999-12")
    assert rows(merged_df) == [(row[0], *row[2:]) for row in actual if row[1] == "all"]


@pytest.mark.parametrize("data", DATA_SETS)
def test_approx_quantiles_within_error_bounds(request, spark, data):
    data_dir = request.getfixturevalue(data)
    paid_prices_sql = """SELECT course_id, list(price ORDER BY price) FROM payment
        WHERE status = 'PAID' AND price > 0 GROUP BY ALL ORDER BY ALL"""
    actual = rows(estimates.approx_payment_quantiles(spark, data_dir))
    for (course, prices), row in zip(
        sql_rows(data_dir, paid_prices_sql), actual, strict=True
    ):
        n, tolerance = len(prices), 0.01 * len(prices) + 1
        assert (*row[:3], row[7]) == (course, n, prices[0], prices[-1])
        assert list(row[2:]) == sorted(row[2:])
        for q, price in zip((0.25, 0.5, 0.75, 0.95), row[3:7]):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * n <= max_rank + tolerance
            )


@pytest.mark.parametrize("data", DATA_SETS)
def test_approx_busiest_courses_within_error_bounds(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact = Counter(
        course for (course,) in sql_rows(data_dir, "SELECT course_id FROM exam_grade")
    )
    total = exact.total()
    actual = rows(estimates.approx_busiest_courses(spark, data_dir))
    assert {c for c, n in exact.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for course, attempts, total_rows in actual:
        assert total_rows == total and exact[course] >= 0.004 * total
        assert abs(attempts - exact[course]) <= 0.001 * total
