"""Academic terms, weekly time slots and default job dates."""

from datetime import datetime
from typing import NamedTuple

DAYS_PER_WEEK = 7
PAIRS_PER_DAY = 6
SLOTS_PER_WEEK = DAYS_PER_WEEK * PAIRS_PER_DAY
IS_VALID_SLOT = f"day_of_week BETWEEN 1 AND {DAYS_PER_WEEK} AND pair_no BETWEEN 1 AND {PAIRS_PER_DAY}"


class Term(NamedTuple):
    """One semester of an academic year."""

    academic_year: int
    semester: int

    @property
    def matches(self) -> str:
        """SQL predicate matching rows in this term."""
        return f"academic_year = {self.academic_year} AND semester = {self.semester}"

    @property
    def earlier(self) -> str:
        """SQL predicate matching rows in any earlier term."""
        year, semester = self
        return f"academic_year < {year} OR (academic_year = {year} AND semester < {semester})"


# Jobs default to these fixed values instead of the system clock, so reruns are deterministic.
AS_OF = datetime(2026, 7, 1)
YEAR_START = datetime(2026, 1, 1)
TERM = Term(2026, 1)
