"""State-defined codes and score tables, and the configurable award policy."""

from dataclasses import dataclass
from decimal import Decimal
from enum import IntEnum

from milepost.errors import InvalidRequestError

DEFAULT_RUN_TERM = "20171"

ESOL = "ESOL"
ABE = "ABE"
AHS = "AHS"

# Program -> CIP code under which its points are reported.
CIP_CODES = {
    ESOL: "1532010300",
    ABE: "1532010200",
    AHS: "1532010202",
    "L9": "1533010200",
    "LE": "1532010303",
}

# Instruction categories (ICS). High school is one of the basic-education categories.
ESOL_ICS = "13204"
ABE_ICS = ("13104", "13201", "13202", "13203")
AHS_ICS = "13202"
ADULT_EDUCATION_ICS = (*ABE_ICS, ESOL_ICS)

# ESOL functioning levels in ascending order, and the levels excluded from the program.
ESOL_LEVELS = ("B", "C", "D", "E", "F", "G")
EXCLUDED_ESOL_LEVELS = ("H", "K", "L", "M", "X")

# Sentinel point code for "no point earned".
NO_POINT = "Z"

# Test types, and the skills that each measures.
ENGLISH_TEST = "CASA"
SUBJECT_TEST = "TABE"
READING = "R"
LISTENING = "L"
SUBJECTS = ("MA", "LA", "RE")

# (min, max) score of each functioning-level band, indexed from band 0.
ENGLISH_BANDS = ((0, 179), (180, 190), (191, 200), (201, 210), (211, 220), (221, 235))
SUBJECT_BANDS = (
    (Decimal("0"), Decimal("1.9")),
    (Decimal("2.0"), Decimal("3.9")),
    (Decimal("4.0"), Decimal("5.9")),
    (Decimal("6.0"), Decimal("8.9")),
)

# Strand -> point code earned by completing each band, indexed from band 0.
LEVEL_POINTS = {
    ESOL: ("A", "B", "C", "D", "E", "F"),
    "MA": ("A", "B", "C", "D"),
    "RE": ("E", "F", "G", "H"),
    "LA": ("J", "K", "M", "N"),
}

# Enrollment transaction types and registration log actions.
ACTIVE = "A"
DROPPED = "D"
ADD = "A"
DROP = "D"
WITHDRAW = "W"
ROSTER_ACTIONS = (ADD, DROP, WITHDRAW)

# Start of the post-test date range for a student's n-th class of the term: either that class's
# registration, or the n-th registration in the student's full history for the strand.
COURSE_ANCHOR = "course"
OVERALL_ANCHOR = "nth_overall"


class RecordType(IntEnum):
    """State record type codes, named after the data this library writes to each."""

    STUDENT = 1
    TEST_SCORE = 2
    ACCELERATION = 3
    PROGRAM = 4
    POINT = 5
    CLASS = 6
    EXAM = 7
    FINANCIAL_AID = 8
    FUNDED_CERTIFICATION = 9


@dataclass(frozen=True)
class AwardPolicy:
    """Configuration for an award calculation.

    Attributes:
        policy_term: From this run term on, ESOL students whose continuous enrollment began
            before it are measured on reading, regardless of their entry scores.
        esol_pretest_months: Lookback window for ESOL pretests, in months before registration.
        abe_pretest_months: Lookback window for ABE pretests, in months before registration.
        esol_anchor: Anchor for the start of ESOL post-test date ranges.
        abe_anchor: Anchor for the start of ABE post-test date ranges.
        direct_programs: (point type, CIP) pairs for which passing a course earns its point.
    """

    policy_term: str = "20171"
    esol_pretest_months: int = 11
    abe_pretest_months: int = 12
    esol_anchor: str = OVERALL_ANCHOR
    abe_anchor: str = COURSE_ANCHOR
    direct_programs: tuple[tuple[str, str], ...] = (
        ("L9", CIP_CODES["L9"]),
        ("LE", CIP_CODES["LE"]),
    )

    def __post_init__(self) -> None:
        for anchor in (self.esol_anchor, self.abe_anchor):
            if anchor not in (COURSE_ANCHOR, OVERALL_ANCHOR):
                raise InvalidRequestError(
                    f"{anchor!r} is neither {COURSE_ANCHOR} nor {OVERALL_ANCHOR}"
                )
        if min(self.esol_pretest_months, self.abe_pretest_months) < 0:
            raise InvalidRequestError("pretest months cannot be negative")


DEFAULT_POLICY = AwardPolicy()
