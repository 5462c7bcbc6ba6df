"""Catalogue structure: how courses are related through programs and prerequisites."""

from registrum.catalogue.overview import program_overview
from registrum.catalogue.prerequisites import (
    course_levels,
    prerequisite_closure,
    prerequisite_cycles,
)
from registrum.catalogue.programs import course_families, course_pairs

__all__ = [
    "course_families",
    "course_levels",
    "course_pairs",
    "prerequisite_closure",
    "prerequisite_cycles",
    "program_overview",
]
