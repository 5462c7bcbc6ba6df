"""Structured Streaming jobs that incrementally update stored tables.

Sources contain duplicates and records that arrive months late, so no watermark is used. Each
`keep_...` function takes any streaming DataFrame and returns a writer that is ready to start;
its `hot` argument is a SQL predicate matching hot keys (heavily duplicated IDs).
Each `stream_...` function replays a stored table through such a writer, including a query restart.
"""

from registrum.streaming.clashes import stream_timetable_clashes
from registrum.streaming.grades import stream_certificates, stream_course_progress
from registrum.streaming.payments import stream_daily_revenue, stream_unpaid_enrollments
from registrum.streaming.sessions import stream_audit_sessions
from registrum.streaming.students import stream_csv_students

__all__ = [
    "stream_audit_sessions",
    "stream_certificates",
    "stream_course_progress",
    "stream_csv_students",
    "stream_daily_revenue",
    "stream_timetable_clashes",
    "stream_unpaid_enrollments",
]
