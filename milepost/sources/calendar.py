"""The term calendar: a small lookup table of a few dozen rows that parameterises every job."""

from bisect import bisect_left
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from milepost.errors import InvalidRequestError

# A thousand years of terms. This limit makes the calendar safe to collect and broadcast.
MAX_TERMS = 3_000

# A difference of this many reporting years between two terms breaks continuous enrolment.
BREAK_YEARS = 2

_CALENDAR_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "term_no": pa.int32(),
        "state_term": pa.string(),
        "state_year": pa.string(),
        "reporting_year": pa.int32(),
        "begin_date": pa.date32(),
        "end_date": pa.date32(),
        "next_term": pa.string(),
        "next_begin_date": pa.date32(),
        "carries_to": pa.string(),
    }
)


@dataclass(frozen=True)
class Term:
    """A single term in the calendar.

    ``term_no`` is the term's 1-based position. ``carries_to`` is the last term in which a student
    who attended this one may return without breaking their continuous enrolment.
    """

    term: str
    term_no: int
    state_term: str
    state_year: str
    reporting_year: int
    begin_date: date
    end_date: date
    next_term: str | None
    next_begin_date: date | None
    carries_to: str


class Calendar:
    """The terms from the trimmed ``term_xwalk`` table, in chronological order."""

    def __init__(self, crosswalk_df: DataFrame):
        self._spark = crosswalk_df.sparkSession
        rows = sorted(crosswalk_df.take(MAX_TERMS + 1), key=lambda row: row.term)
        if len(rows) > MAX_TERMS:
            raise InvalidRequestError(
                f"term_xwalk holds over {MAX_TERMS} rows, so it is no calendar"
            )
        years = [int(row.state_year[:4]) for row in rows]
        self.terms = {
            row.term: Term(
                term=row.term,
                term_no=index + 1,
                state_term=row.state_term,
                state_year=row.state_year,
                reporting_year=years[index],
                begin_date=date.fromisoformat(row.sess_beg_dt),
                end_date=date.fromisoformat(row.sess_end_dt),
                next_term=next_row and next_row.term,
                next_begin_date=next_row and date.fromisoformat(next_row.sess_beg_dt),
                carries_to=rows[
                    bisect_left(years, years[index] + BREAK_YEARS) - 1
                ].term,
            )
            for index, (row, next_row) in enumerate(zip(rows, [*rows[1:], None]))
        }

    @property
    def state_terms(self) -> list[str]:
        """The state reporting code of each term."""
        return [term.state_term for term in self.terms.values()]

    def __getitem__(self, term: str) -> Term:
        if term not in self.terms:
            raise InvalidRequestError(f"term {term!r} is not in the calendar")
        return self.terms[term]

    def runnable(self, term: str) -> Term:
        """Return the term, raising if it has no next term, whose start date a run requires."""
        if self[term].next_term is None:
            raise InvalidRequestError(f"term {term} has no next term in the calendar")
        return self[term]

    def run_terms(self, first: str | None = None, last: str | None = None) -> list[str]:
        """Return an inclusive term range; bounds default to the first and last runnable terms."""
        start = 1 if first is None else self.runnable(first).term_no
        end = len(self.terms) - 1 if last is None else self.runnable(last).term_no
        if start > end:
            raise InvalidRequestError(
                f"the range {first} to {last} is reversed or holds no term"
            )
        return list(self.terms)[start - 1 : end]

    @cached_property
    def _frame(self) -> DataFrame:
        rows = [asdict(term) for term in self.terms.values()]
        return self._spark.createDataFrame(pa.Table.from_pylist(rows, _CALENDAR_SCHEMA))

    def lookup(self, *columns: str, **aliases: str) -> DataFrame:
        """Select ``Term`` fields as a broadcast DataFrame; ``run_term="term"`` aliases a field."""
        aliased_columns = (col(field).alias(name) for name, field in aliases.items())
        return broadcast(self._frame.select(*columns, *aliased_columns))
