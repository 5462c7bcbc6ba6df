"""Convert tables between the nested layout and the relational model."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.model import nested, relational
from registrum.operators.mutations import conform_to_table

Reader = Callable[[str], DataFrame]

# Relational tables in each nested table. The first is the root, with one row per nested row.
FLAT_TABLES_BY_NESTED = {
    "user_account": (
        "account",
        "teacher",
        "admin_staff",
        "student",
        "teacher_workslot",
        "schedule_ack",
    ),
    "course": ("course", "course_prereq", "program_course"),
    "program": ("program",),
    "enrollment": ("student_group_enrollment",),
    "study_group": ("study_group",),
    "exam_grade": ("exam_grade", "retake", "certificate"),
    "events": ("audit_log",),
}
NESTED_TABLE_BY_FLAT = {
    flat_name: nested_name
    for nested_name, flat_names in FLAT_TABLES_BY_NESTED.items()
    for flat_name in flat_names
}
# Foreign key from each child table to its parent.
PARENT_KEY_BY_TABLE = {
    **dict.fromkeys(("teacher_workslot", "schedule_ack"), "teacher_id"),
    **dict.fromkeys(("course_prereq", "program_course"), "course_id"),
    **dict.fromkeys(("retake", "certificate"), "grade_id"),
}
# Each child table's array column and the expressions to select from an `element` at index `place`.
_ARRAY_COLUMNS = {
    "teacher_workslot": ("workslots", ["element.*"]),
    "schedule_ack": ("acks", ["element.*", "place + 1 AS answer_no"]),
    "course_prereq": ("prereq_course_ids", ["element AS prereq_course_id"]),
    "program_course": ("programs", ["element.*"]),
}

# Mapping from nested to relational column names, where they differ.
_COLUMN_RENAMES = {
    "user_account": {"account_role": "role", "staff_position": "position"},
    "course": {"course_name": "name", "course_hours": "hours"},
    "program": {"program_name": "name"},
    "study_group": {"group_name": "name"},
    "events": {
        "event_id": "log_id",
        "event_type": "action",
        "props": "details",
        "ts": "created_at",
    },
}


def _extract_program_entries(course: DataFrame) -> DataFrame:
    return course.selectExpr("course_id", "inline(programs)").filter(
        "program_id IS NOT NULL"
    )


def _extract_schedule_acks(account: DataFrame) -> DataFrame:
    acks = account.selectExpr("user_id", "posexplode(acks) AS (place, answer)")
    return acks.selectExpr(
        "user_id AS teacher_id", "answer.*", "place + 1 AS answer_no"
    )


def _extract_retakes(grade: DataFrame) -> DataFrame:
    return grade.filter("retake IS NOT NULL").selectExpr(
        "*", "retake.*", "exam_date AS taken_at"
    )


def _extract_certificates(grade: DataFrame) -> DataFrame:
    certified_grades = grade.filter("certificate IS NOT NULL")
    return certified_grades.select(
        "certificate.*", "student_user_id", "course_id", "grade_id"
    ).distinct()


_FLATTEN_TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "teacher": lambda df: df.filter("role = 'TEACHER'"),
    "admin_staff": lambda df: df.filter("role = 'ADMIN'"),
    "student": lambda df: df.filter("role = 'STUDENT'"),
    "teacher_workslot": lambda df: df.selectExpr(
        "user_id AS teacher_id", "inline(workslots)"
    ),
    "schedule_ack": _extract_schedule_acks,
    "course_prereq": lambda df: df.selectExpr(
        "course_id", "explode(array_distinct(prereq_course_ids)) AS prereq_course_id"
    ).filter("prereq_course_id IS NOT NULL"),
    "program_course": _extract_program_entries,
    "retake": _extract_retakes,
    "certificate": _extract_certificates,
}


def flatten(name: str, read_nested: Reader) -> DataFrame:
    """Extract a relational table from the nested table that contains it."""
    if name not in NESTED_TABLE_BY_FLAT:
        return read_nested(name)
    df = read_nested(NESTED_TABLE_BY_FLAT[name]).withColumnsRenamed(
        _COLUMN_RENAMES.get(NESTED_TABLE_BY_FLAT[name], {})
    )
    return conform_to_table(
        relational.TABLES[name],
        _FLATTEN_TRANSFORMS[name](df) if name in _FLATTEN_TRANSFORMS else df,
    )


def flatten_raw(name: str, read_nested: Reader) -> DataFrame:
    """Extract a relational table like `flatten`, but keep duplicates and null array elements.

    `source_id` is the first column of the source row, and `place` is the element's array index.
    """
    source_table = nested.EXPORT_TABLES[NESTED_TABLE_BY_FLAT.get(name, name)]
    lineage_exprs = f"{source_table.columns[0]} AS source_id", "0 AS place"
    df = read_nested(source_table.name).selectExpr("*", *lineage_exprs)
    df = df.withColumnsRenamed(_COLUMN_RENAMES.get(source_table.name, {}))
    if name in _ARRAY_COLUMNS:
        array_column, element_exprs = _ARRAY_COLUMNS[name]
        exploded = df.selectExpr(
            "source_id", f"posexplode({array_column}) AS (place, element)"
        )
        df = exploded.selectExpr(
            "*", f"source_id AS {PARENT_KEY_BY_TABLE[name]}", *element_exprs
        )
    elif name == "certificate":
        df = df.filter("certificate IS NOT NULL").select("*", "certificate.*")
    elif name in _FLATTEN_TRANSFORMS:
        df = _FLATTEN_TRANSFORMS[name](df)
    return conform_to_table(relational.TABLES[name], df, keep=["source_id", "place"])


def _with_profile(accounts: DataFrame, profiles: DataFrame, role: str) -> DataFrame:
    """Overwrite the profile columns of accounts with `role`, leaving other values unchanged."""
    profile_columns = [
        c for c in profiles.columns if c in accounts.columns and c != "user_id"
    ]
    profile_structs = profiles.select(
        "user_id", F.struct(*profile_columns).alias("profile")
    )
    updates = {
        c: F.expr(f"IF(role = '{role}', profile.{c}, {c})") for c in profile_columns
    }
    return (
        accounts.join(profile_structs, "user_id", "left")
        .withColumns(updates)
        .drop("profile")
    )


def _with_child_array(
    parents: DataFrame,
    children: DataFrame,
    link: str,
    name: str,
    element: str,
    order: str = "0",
) -> DataFrame:
    join_key = parents.columns[0]
    entries_sql = f"sort_array(collect_list(named_struct('place', {order}, 'element', {element})))"
    child_arrays = children.groupBy(F.col(link).alias(join_key)).agg(
        F.expr(f"{entries_sql}.element AS {name}")
    )
    return parents.drop(name).join(child_arrays, join_key, "left")


def _with_child_struct(
    grades: DataFrame, children: DataFrame, name: str, order: str
) -> DataFrame:
    """Embed each grade's earliest child row as a struct, since the schema allows only one."""
    (field,) = (field for field in nested.EXAM_GRADE.fields if field.name == name)
    entry = F.struct(
        order, F.struct(*(member.name for member in field.members)).alias("child")
    )
    children_by_grade = children.filter("grade_id IS NOT NULL").groupBy("grade_id")
    return grades.drop(name).join(
        children_by_grade.agg(F.min(entry)["child"].alias(name)), "grade_id", "left"
    )


_NEST_TRANSFORMS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "teacher": partial(_with_profile, role="TEACHER"),
    "admin_staff": partial(_with_profile, role="ADMIN"),
    "student": partial(_with_profile, role="STUDENT"),
    "teacher_workslot": partial(
        _with_child_array,
        link="teacher_id",
        name="workslots",
        element="struct(academic_year, semester, day_of_week, pair_no)",
    ),
    "schedule_ack": partial(
        _with_child_array,
        link="teacher_id",
        name="acks",
        element="struct(schedule_version_id, status)",
        order="answer_no",
    ),
    "course_prereq": partial(
        _with_child_array,
        link="course_id",
        name="prereq_course_ids",
        element="prereq_course_id",
    ),
    "program_course": partial(
        _with_child_array,
        link="course_id",
        name="programs",
        element="struct(program_id, seq_no)",
    ),
    "retake": partial(_with_child_struct, name="retake", order="taken_at"),
    "certificate": partial(_with_child_struct, name="certificate", order="issued_at"),
}


def nest(
    name: str,
    read_flat: Reader,
    base_df: DataFrame | None = None,
    changed_tables: Collection[str] = (),
) -> DataFrame:
    """Build a nested table from its relational tables.

    If `base_df` is given, only `changed_tables` are applied to it. This preserves values that the
    relational model cannot represent, such as the name of an account with an unrecognized role.
    """
    if name not in FLAT_TABLES_BY_NESTED:
        return read_flat(name)
    table, nested_to_flat, (root_table, *child_tables) = (
        nested.EXPORT_TABLES[name],
        _COLUMN_RENAMES.get(name, {}),
        FLAT_TABLES_BY_NESTED[name],
    )
    flat_to_nested = {
        flat_name: nested_name for nested_name, flat_name in nested_to_flat.items()
    }
    if base_df is None or not child_tables:
        root_df = conform_to_table(
            table, read_flat(root_table).withColumnsRenamed(flat_to_nested)
        )
        df = root_df.withColumnsRenamed(nested_to_flat)
        changed_tables = child_tables
    else:
        df = base_df.withColumnsRenamed(nested_to_flat)
    if root_table in changed_tables:
        join_key, *root_columns = relational.TABLES[root_table].columns
        remaining_df = df.drop(*root_columns)
        df = read_flat(root_table).join(
            remaining_df.distinct() if table.at_least_once else remaining_df,
            join_key,
            "left",
        )
    for child_table in child_tables:
        if child_table in changed_tables:
            df = _NEST_TRANSFORMS[child_table](df, read_flat(child_table))
    return conform_to_table(table, df.withColumnsRenamed(flat_to_nested))
