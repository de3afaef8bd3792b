"""Repair of connection records: spelling variants become one spelling, impossible values NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farpoint.functions import sql as S
from farpoint.operators.quality import MAX_LABEL_LENGTH
from farpoint.schema import DOUBLE_COLUMNS, INT_COLUMNS, RECORD_COLUMNS

SPACE = r"\p{IsWhite_Space}"
EDGES = rf"\A{SPACE}+|{SPACE}+\z"
LABEL_EDGES = rf"\A{SPACE}+|[.{SPACE}]+\z"


def cleaned_sql(name: str) -> str:
    """SQL for the repaired value of a record column; repairing it again changes nothing."""
    c = S.ident(name)
    if name in INT_COLUMNS:
        return f"CASE WHEN {c} >= 0 THEN {c} END"
    if name in DOUBLE_COLUMNS:
        return f"CASE WHEN {c} >= 0 AND {c} <= 1 THEN {c} END"  # NaN counts as larger than 1
    if name == "label":
        text = f"nullif(regexp_replace(lower({c}), {S.literal(LABEL_EDGES)}, ''), '')"
        return f"CASE WHEN length({text}) < {MAX_LABEL_LENGTH} THEN concat({text}, '.') END"
    case = "upper" if name == "flag" else "lower"
    return f"nullif(regexp_replace({case}({c}), {S.literal(EDGES)}, ''), '')"


def clean_records(records: DataFrame) -> DataFrame:
    """``records`` with repaired record columns; all other columns stay as they are.

    Text loses white space at both ends and becomes lower case, flags upper case.  Labels end
    in exactly one full stop, as in capture files, and are NULL beyond 64 characters.  Empty
    text, negative integers and rates outside 0 to 1 become NULL.
    """
    return records.select(*S.exprs([f"{cleaned_sql(c)} AS {S.ident(c)}" if c in RECORD_COLUMNS else S.ident(c) for c in records.columns]))
