"""Clinical values with their units in lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Units as written in the papers; 'l' may be a capital after a slash, and either code point of mu is used.
UNITS = ["mmHg", "kg", "mg", "cm", "°C", "g/l", "G/l", "mg/l", "mmol/l", "µmol/l", "UI/l", "ml/min"]

_SPACE = r"\p{IsWhite_Space}*"
_NUMBER = r"(?<![\p{L}0-9.,])([0-9]+(?:[.,][0-9]+)?)"
_UNIT = "(" + "|".join(UNITS).replace("/l", "/[lL]").replace("µ", "[µμ]") + r")(?![\p{L}0-9/²³])"
#: Groups: the value before a slash (155 in 155/92 mmHg), the value, the unit.
MEASUREMENT = f"(?:{_NUMBER}{_SPACE}/{_SPACE})?{_NUMBER}{_SPACE}{_UNIT}"


def measurements(lines: DataFrame) -> DataFrame:
    """One row per value with a unit, numbered from left to right within its line (``pos``)."""
    groups = [F.regexp_extract_all("text", F.lit(MEASUREMENT), F.lit(n)).alias(name) for n, name in ((1, "first"), (2, "value"), (3, "unit"))]
    found = lines.where(F.col("text").rlike(MEASUREMENT)).select(
        "file_id", "collection", "year", "line_no", F.posexplode(F.arrays_zip(*groups)).alias("at", "m"))

    def number(text):
        return F.translate(F.nullif(text, F.lit("")), ",", ".").cast("double")

    return found.select("file_id", "collection", "year", "line_no", (F.col("at") + 1).cast("int").alias("pos"), number(F.col("m.value")).alias("value"),
                        F.replace(F.translate("m.unit", "μ", "µ"), F.lit("/L"), F.lit("/l")).alias("unit"), number(F.col("m.first")).alias("first_value"))
