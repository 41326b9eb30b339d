"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from milepost.models import courses, progress, students
from milepost.plans import (
    audits,
    award_reports,
    award_steps,
    awards,
    enrollment_reports,
    estimates,
    imports,
    loads,
    networks,
    publishing,
    resends,
    score_reports,
    snapshots,
    state_build,
    student_files,
    term_build,
    upkeep,
)
from milepost.streaming import points, registration, scores

Job = Callable[..., DataFrame]

_MODULES = (
    awards,
    term_build,
    publishing,
    award_steps,
    imports,
    resends,
    state_build,
    snapshots,
    loads,
    upkeep,
    audits,
    award_reports,
    student_files,
    score_reports,
    enrollment_reports,
    estimates,
    networks,
    registration,
    scores,
    points,
    progress,
    students,
    courses,
)


def _is_job(name: str, member: object) -> bool:
    """Check for a public function whose first two parameters are ``spark`` and ``source``."""
    return (
        inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    )


JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(name, member) and member.__module__ == module.__name__
}
