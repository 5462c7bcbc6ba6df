"""Machine learning jobs, with feature engineering and model training in Spark."""

from registrum.learning.first_attempt import predict_first_attempt
from registrum.learning.leniency import examiner_leniency
from registrum.learning.recommendations import recommend_courses
from registrum.learning.segments import segment_students

__all__ = [
    "examiner_leniency",
    "predict_first_attempt",
    "recommend_courses",
    "segment_students",
]
