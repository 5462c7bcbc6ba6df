"""Tests for the ML models: holdout accuracy, closed-form solutions and absence of target leakage."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from registrum import learning
from registrum.model.calendar import YEAR_START
from registrum.sources.store import Store
from tests.support import measured, rows, sql_rows, table
from tests.untidy_data import generate_dirty_tables

FIRST_ATTEMPTS_SQL = """
    SELECT grade_id, student_user_id, course_id, passed, exam_date FROM exam_grade
    QUALIFY
        row_number() OVER (PARTITION BY student_user_id, course_id ORDER BY exam_date, grade_id) = 1
    ORDER BY grade_id"""
PURCHASES_SQL = """
    SELECT student_id, course_id, min(paid_at) FROM payment JOIN course USING (course_id)
    WHERE status = 'PAID' GROUP BY ALL"""
LAST_YEAR = datetime(2025, 5, 1)


def test_first_attempt_predictions_beat_pass_rate_baseline(spark, sample_dir, out_dir):
    attempts = sql_rows(sample_dir, FIRST_ATTEMPTS_SQL)
    predictions = rows(learning.predict_first_attempt(spark, sample_dir, out_dir))
    assert [row[:4] for row in predictions] == [
        row[:4] for row in attempts if row[4] >= YEAR_START
    ]

    pass_rate = np.mean([row[3] for row in attempts if row[4] < YEAR_START])
    model_error = np.mean(
        [(probability - passed) ** 2 for *_, passed, probability in predictions]
    )
    baseline_error = np.mean([(pass_rate - row[3]) ** 2 for row in predictions])
    assert model_error <= 0.8 * baseline_error
    assert Store(spark, out_dir).marks["first_attempt_error"] == pytest.approx(
        {
            "attempts": len(predictions),
            "model_error": model_error,
            "baseline_error": baseline_error,
        }
    )


def test_predictions_ignore_simultaneous_and_future_results(spark, export, untidy_dir):
    exam_dates = {row[0]: row[4] for row in sql_rows(untidy_dir, FIRST_ATTEMPTS_SQL)}
    cutoff = sorted(date for date in exam_dates.values() if date >= YEAR_START)[10]
    tables = generate_dirty_tables(seed=7)
    for name, date_column in (
        ("exam_grade", "exam_date"),
        ("entrance_exam", "taken_at"),
    ):
        for row in tables[name]:
            if row[date_column] >= cutoff:
                row.update(grade_value=100, passed=True)

    before, after = (
        dict(
            rows(
                learning.predict_first_attempt(spark, data_dir),
                "grade_id",
                "pass_probability",
            )
        )
        for data_dir in (untidy_dir, export(**tables))
    )
    changed_dates = [exam_dates[i] for i in before if abs(before[i] - after[i]) > 1e-9]
    assert changed_dates and min(changed_dates) > cutoff
    assert all(0 <= probability <= 1 for probability in before.values())


@pytest.mark.parametrize(
    ("history", "expected"), [([], 0.5), ([True], 1.0), ([False], 0.0)]
)
def test_predictions_with_minimal_training_data(spark, export, history, expected):
    training_rows = [
        {"student_user_id": 2, "exam_date": LAST_YEAR, "passed": p} for p in history
    ]
    predictions_df = learning.predict_first_attempt(
        spark, export(exam_grade=[*training_rows, {}])
    )
    assert rows(predictions_df, "pass_probability") == [(expected,)]


@pytest.mark.parametrize("data", ["sample_dir", "untidy_dir"])
def test_leniency_matches_closed_form_ridge_solution(request, spark, data):
    data_dir = request.getfixturevalue(data)
    valid_grades_sql = """SELECT DISTINCT grade_id, course_id, examiner_teacher_id, grade_value
        FROM exam_grade WHERE grade_value BETWEEN 0 AND 100"""
    _, courses, examiners, scores = map(
        np.array, zip(*sql_rows(data_dir, valid_grades_sql))
    )
    ids = np.unique(examiners)
    design = (
        np.hstack([examiners[:, None] == ids, courses[:, None] == np.unique(courses)])
        * 1.0
    )
    regularized_gram = design.T @ design + 20 * np.eye(design.shape[1])
    effects = np.linalg.solve(regularized_gram, design.T @ (scores - scores.mean()))

    actual = rows(learning.examiner_leniency(spark, data_dir))
    assert [row[:2] for row in actual] == [(i, (examiners == i).sum()) for i in ids]
    assert [row[2] for row in actual] == pytest.approx(
        [scores[examiners == i].mean() for i in ids]
    )
    assert [row[3] for row in actual] == pytest.approx(
        scores.mean() + effects[: len(ids)], abs=1e-7
    )


@pytest.mark.parametrize(
    ("scores", "expected"), [([None], []), ([70, 70], [(1, 2, 70.0, 70.0)])]
)
def test_leniency_with_null_or_constant_scores(spark, export, scores, expected):
    data_dir = export(exam_grade=[{"grade_value": score} for score in scores])
    assert rows(learning.examiner_leniency(spark, data_dir)) == expected


def test_leniency_driver_result_size_does_not_scale_with_examiners(spark, export):
    def measure_result_size(num_schools: int) -> int:
        template = [(0, 0, 90), (0, 1, 60), (1, 1, 75)]
        grades = [
            (2 * i + c, 2 * i + e, score)
            for i in range(num_schools)
            for c, e, score in template
        ]
        data_dir = export(
            exam_grade=table("course_id examiner_teacher_id grade_value", *grades)
        )
        with measured(spark) as metrics:
            learning.examiner_leniency(spark, data_dir).write.format("noop").mode(
                "append"
            ).save()
        return metrics["returned"]

    assert measure_result_size(10_000) < 1.5 * measure_result_size(10)


def validated_offers_and_purchases(
    data_dir: str, recommendations: list[tuple]
) -> tuple[dict, dict, dict]:
    """Validate recommendations and return them with training and holdout purchases, by student."""
    catalogue = {
        course for (course,) in sql_rows(data_dir, "SELECT course_id FROM course")
    }
    offers = defaultdict(list)
    training = defaultdict(set)
    holdout = defaultdict(set)
    for student, course, purchased_at in sql_rows(data_dir, PURCHASES_SQL):
        (training if purchased_at < YEAR_START else holdout)[student].add(course)
    for student, rank, course in recommendations:
        offers[student].append(course)
        assert rank == len(offers[student])
    assert offers.keys() <= training.keys()
    for student, courses in training.items():
        assert set(offers[student]) <= catalogue - courses
        assert (
            len(set(offers[student]))
            == len(offers[student])
            == min(5, len(catalogue - courses))
        )
    return offers, training, holdout


def test_recommendations_beat_popularity_baseline(spark, sample_dir, out_dir):
    recommendations = rows(learning.recommend_courses(spark, sample_dir, out_dir))
    offers, training, holdout = validated_offers_and_purchases(
        sample_dir, recommendations
    )
    buyer_counts = Counter(
        course for courses in training.values() for course in courses
    )
    popular_courses = sorted(
        buyer_counts, key=lambda course: (-buyer_counts[course], course)
    )
    model_hits = sum(bool(holdout[s] & set(offers[s])) for s in training)
    baseline_hits = sum(
        bool(holdout[s] & set([c for c in popular_courses if c not in training[s]][:5]))
        for s in training
    )
    assert model_hits > 1.5 * baseline_hits
    reported_hits = Store(spark, out_dir).marks["recommendation_hits"]
    assert reported_hits == {"model": model_hits, "baseline": baseline_hits}


def test_holdout_payments_do_not_influence_recommendations(spark, export, untidy_dir):
    tables = generate_dirty_tables(seed=7)
    tables["payment"] = [
        row for row in tables["payment"][::-1] if row["paid_at"] < YEAR_START
    ]
    recommendations = rows(learning.recommend_courses(spark, untidy_dir))
    validated_offers_and_purchases(untidy_dir, recommendations)
    assert rows(learning.recommend_courses(spark, export(**tables))) == recommendations


def test_small_catalogue_yields_fewer_recommendations(spark, export):
    data_dir = export(course=[{}] * 3, payment=[{"course_id": 2, "paid_at": LAST_YEAR}])
    assert rows(learning.recommend_courses(spark, data_dir)) == [(1, 1, 1), (1, 2, 3)]


@pytest.mark.parametrize("data", ["sample_dir", "untidy_dir"])
def test_segments_are_compact_and_reproducible_from_saved_model(
    request, spark, out_dir, data
):
    data_dir = request.getfixturevalue(data)
    features_sql = """
        SELECT user_id, count(*), avg(grade_value), (
            SELECT count(DISTINCT course_id) FROM payment
            WHERE student_id = user_id AND status = 'PAID'
        )
        FROM (SELECT DISTINCT * FROM exam_grade WHERE grade_value BETWEEN 0 AND 100)
        JOIN user_account ON user_id = student_user_id AND account_role = 'STUDENT'
        GROUP BY user_id ORDER BY user_id"""
    actual = np.array(rows(learning.segment_students(spark, data_dir, out_dir)))
    assert actual[:, :4] == pytest.approx(np.array(sql_rows(data_dir, features_sql)))

    features = actual[:, 1:4]
    segments = actual[:, 4].astype(int)
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((scaled - centroids[segments]) ** 2).sum() <= 0.5 * (scaled**2).sum()

    store = Store(spark, out_dir)
    mean, std = np.array(rows(store.read("segment_scaling")))[:, 1:].astype(float).T
    saved_centroids = np.array(rows(store.read("segment_centre")))[:, 1:]
    distances = ((((features - mean) / std)[:, None] - saved_centroids) ** 2).sum(
        axis=2
    )
    assert (distances.argmin(axis=1) == segments).all()


@pytest.mark.parametrize("students", [0, 3])
def test_students_with_identical_features_share_a_segment(spark, export, students):
    grades = [{"student_user_id": i + 1, "grade_value": 70} for i in range(students)]
    segments_df = learning.segment_students(
        spark, export(user_account=[{}] * 3, exam_grade=grades)
    )
    assert rows(segments_df, "segment") == [(0,)] * students
