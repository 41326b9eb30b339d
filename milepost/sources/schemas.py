"""Declared schemas for all source tables."""

from pyspark.sql.types import (
    CharType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from milepost.errors import SchemaMismatchError

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
SCORE = DecimalType(8, 3)
TIMESTAMP = TimestampType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns from the given names and types."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


SCHEMAS = {
    "class_enrollments": columns(
        stdnt_id=TEXT,
        crs_id=TEXT,
        eff_trm=TEXT,
        ref_num=TEXT,
        att_date=TEXT,
        grd_dt=TEXT,
        grade=TEXT,
        trnsctn_ty=TEXT,
    ),
    "class_log": columns(
        log_id=BIGINT,
        ref_num=TEXT,
        stdnt_id=TEXT,
        log_date=INT,
        log_action=TEXT,
        logged_at=TIMESTAMP,
    ),
    "subtests": columns(
        student_id=TEXT,
        tst_ty=TEXT,
        tst_frm=TEXT,
        tst_scr=SCORE,
        tst_dt=TEXT,
        subtest=TEXT,
        entered_at=TIMESTAMP,
    ),
    "reported_classes": columns(de1021=TEXT, de1028=TEXT, de3001=TEXT, de3022=TEXT),
    "reported_points": columns(
        de1021=TEXT, de1028=TEXT, de2101=TEXT, de2105=TEXT, submission_type=TEXT
    ),
    "import_lines": columns(
        file_id=BIGINT, line_no=BIGINT, received_at=TIMESTAMP, line_text=TEXT
    ),
    "term_xwalk": columns(
        term=TEXT, state_term=TEXT, state_year=TEXT, sess_beg_dt=TEXT, sess_end_dt=TEXT
    ),
    "course_versions": columns(crs_id=TEXT, eff_trm=TEXT, end_trm=TEXT, ics_num=TEXT),
    "point_catalog": columns(
        crs_id=TEXT,
        comp_point_ty=TEXT,
        comp_point_id=TEXT,
        comp_point_seq=INT,
        cip_cd=TEXT,
        eff_trm=TEXT,
        end_trm=TEXT,
        initial_functioning_level=TEXT,
    ),
    "course_subjects": columns(crs_id=TEXT, subject=TEXT, init_func_level=TEXT),
    "code_values": columns(
        isn=BIGINT, table_name=TEXT, code=TEXT, cnxarraycolumn=TEXT, field_value=TEXT
    ),
    "form_ranges": columns(form=TEXT, subtest=TEXT, lower_range=INT, upper_range=INT),
    "student_profiles": columns(
        profile_id=BIGINT,
        stdnt_id=TEXT,
        eff_trm=TEXT,
        birth_dt=TEXT,
        sex=TEXT,
        residency=TEXT,
    ),
    "financial_aid": columns(
        aid_id=BIGINT, stdnt_id=TEXT, term=TEXT, fund_cd=TEXT, amount=DecimalType(9, 2)
    ),
    "acceleration_credits": columns(
        credit_id=BIGINT,
        stdnt_id=TEXT,
        crs_id=TEXT,
        method=TEXT,
        hours=DecimalType(5, 1),
        posted_dt=TEXT,
    ),
    "certifications": columns(
        exam_id=BIGINT, stdnt_id=TEXT, term=TEXT, cert_cd=TEXT, result=TEXT, funded=TEXT
    ),
}

# Exact column types vary between sources, so any type in the same family is accepted.
_TYPE_FAMILIES = (
    (StringType, CharType, VarcharType),
    (NumericType,),
    (TimestampType, TimestampNTZType),
)


def _is_same_type_family(left: DataType, right: DataType) -> bool:
    return any(
        isinstance(left, family) and isinstance(right, family)
        for family in _TYPE_FAMILIES
    )


def resolve_schema(table: str, source_schema: StructType) -> StructType:
    """Return the declared schema followed by any extra source columns, with lowercase names.

    Raises ``SchemaMismatchError`` listing every declared column that is missing or has an
    incompatible type.
    """
    source_types = {field.name.lower(): field.dataType for field in source_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in source_types:
            errors.append(f"{field.name} is missing")
        elif not _is_same_type_family(source_types[field.name], field.dataType):
            actual = source_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")
    extra_columns = {
        name: dtype
        for name, dtype in source_types.items()
        if name not in SCHEMAS[table].names
    }
    return StructType([*SCHEMAS[table], *columns(**extra_columns)])
