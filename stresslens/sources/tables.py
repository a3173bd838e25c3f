"""Readers for the survey tables with declared schemas.

Every survey answer is read as text exactly as delivered, so codes keep their
leading zeros and junk amounts are visible; ids, years, weights and status
flags keep their number types.  Schemas are declared, never inferred, and a
reader selects only the columns a job asks for so the Parquet scan prunes the
rest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Household detail: text answers with optional integer status flags.
_HD_TEXT = [
    "HY020", "vhRentaa", "HX240", "HX040", "HX060", "vhPobreza", "vhMATDEP",
    "HS011", "HS021", "HS031", "HS060", "HS120", "HS040", "HS050", "HS090",
    "HS110", "HS150", "HD080", "HH050", "HH010", "HH021", "HH030", "HH060",
    "HH070", "cuotahip", "HI010", "HI020", "HI030", "HI040", "HS200", "HS210",
    "HS220",
]
_HD_FLAGGED = {
    "HY020", "HS011", "HS021", "HS031", "HS150", "HH060", "cuotahip", "HI020",
    "HI030", "HS200", "HS210", "HS220",
}

_HD_FIELDS: list[tuple[str, T.DataType]] = [("HB030", L), ("HB010", I), ("HB020", S)]
for _name in _HD_TEXT:
    _HD_FIELDS.append((_name, S))
    if _name in _HD_FLAGGED:
        _HD_FIELDS.append((f"{_name}_F", I))
_HD_FIELDS += [("HB070_F", I), ("HB100_F", I)]

_AD_FIELDS: list[tuple[str, T.DataType]] = [
    ("PB030", L), ("PB010", I), ("PB020", S), ("PB040", D), ("PB150", S),
    ("PL032", S), ("PL040A", S), ("PL060", S), ("PL060_F", I), ("PL145", S),
    ("PL141", S), ("PL150", S), ("PL200", S), ("PL080", S), ("PL271", S),
    ("PL271_F", I), ("PL051A", S), ("PL111AA", S), ("PE041", S), ("PH010", S),
    ("PH020", S), ("PH030", S), ("PH040", S), ("PH040_F", I), ("PY010N", S),
    ("PY020N", S),
] + [(f"PL211{m}", S) for m in "ABCDEFGHIJKL"]

SCHEMAS: dict[str, T.StructType] = {
    "household_register": _schema([
        ("DB030", L), ("DB010", I), ("DB020", S), ("DB040", S), ("DB090", D),
        ("DB100", S), ("DB135", I),
    ]),
    "household_detail": _schema(_HD_FIELDS),
    "person_register": _schema([
        ("RB030", L), ("RB010", I), ("RB020", S), ("RB050", D), ("RB080", S),
        ("RB081", S), ("RB090", S), ("RB280", S), ("RB290", S), ("vrLOWJOB", S),
        ("vrEU2020", S), ("vrMATSOCDEP", S), ("vrEU2030_nuevo", S),
    ]),
    "adult_detail": _schema(_AD_FIELDS),
    "responses": _schema([
        ("response_id", L), ("employee_id", S), ("signature", S), ("consent", B),
        ("submitted_at", T.TimestampNTZType()), ("received_at", T.TimestampNTZType()),
        ("age", I), ("sex", S), ("marital_status", S), ("children", I),
        ("education", S), ("contract", S), ("schedule", S), ("weekly_hours", I),
        ("years_worked", I), ("job_family", S), ("income_change", S),
        ("income_outlook", S), ("tenure", S), ("mortgage", D), ("rent", D),
        ("housing_cost", D), ("household_income", D), ("rooms", I),
        ("members_14_up", I), ("members_under_14", I),
        ("cannot_afford", T.ArrayType(S)), ("debt_burden", S),
        ("dental_burden", S), ("medicine_burden", S),
    ]),
    "codebook": _schema([("variable", S), ("code", S), ("label", S), ("position", I)]),
}

# Key column of each survey file.
KEYS = {
    "household_register": "DB030",
    "household_detail": "HB030",
    "person_register": "RB030",
    "adult_detail": "PB030",
    "responses": "response_id",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read one survey table with its declared schema.

    ``columns`` narrows the projection so only those Parquet columns are read.
    Tables without a declared schema are read as stored.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that sorts and merges both sides, whatever their size.

    A few columns of a well compressed file look small enough to broadcast when
    they are tens of millions of rows; the driver and every task would hold them all.
    """
    return df.hint("shuffle_merge")
