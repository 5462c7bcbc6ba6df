"""Timetable generation and reports for rooms, teachers and students."""

from registrum.timetable.clashes import timetable_clashes
from registrum.timetable.placement import build_timetable
from registrum.timetable.rooms import eligible_rooms, room_utilization
from registrum.timetable.weeks import (
    schedule_version_diff,
    student_timetables,
    teacher_free_slots,
)

__all__ = [
    "build_timetable",
    "eligible_rooms",
    "room_utilization",
    "schedule_version_diff",
    "student_timetables",
    "teacher_free_slots",
    "timetable_clashes",
]
