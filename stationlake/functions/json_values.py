"""Strictly typed JSON accessors built on Spark's VARIANT type.

Clients send ``"5"`` instead of 5 and ``true`` where a number is expected. Reading with a fixed
schema would coerce or hide such values; these accessors return null unless the JSON type matches.
Each is a single CASE with the expensive work in its condition, where Spark eliminates common subexpressions.
"""

import sys
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.columns import null_as_false
from stationlake.functions.text import parse_decimal, trim_whitespace

_MAX_FLOAT = sys.float_info.max


def parse_object(text: Column | str) -> Column:
    """Parse the text as a VARIANT, returning null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array followed by its own checksum, which must then parse as the second element.
    """
    checksum = F.hash(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    is_object = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    is_single_value = wrapped.isNotNull() & (
        F.try_variant_get(wrapped, "$[1]", "long") == checksum
    )
    return F.when(
        is_object & is_single_value, F.try_variant_get(wrapped, "$[0]", "variant")
    )


@dataclass(frozen=True)
class Json:
    """Accessor for a JSON path in a VARIANT column: ``Json("body")["document"]["batchId"].string()``."""

    column: Column | str
    path: str = "$"

    def __getitem__(self, key: str) -> "Json":
        return Json(self.column, f"{self.path}['{key}']")

    def value(self) -> Column:
        """Return the VARIANT at this path; SQL null only if the path is missing."""
        return self._as("variant")

    def is_absent(self) -> Column:
        """Return whether the field is missing. A JSON null counts as present."""
        return self.value().isNull()

    def if_absent(self, default: object, parsed: Column) -> Column:
        """Return ``default`` if the field is missing, otherwise ``parsed``. Invalid values stay null."""
        return F.when(self.is_absent(), default).otherwise(parsed)

    def is_absent_or_null(self) -> Column:
        """Return whether the field is missing or a JSON null."""
        return self.is_absent() | F.is_variant_null(self.value())

    def is_object(self) -> Column:
        """Return whether the value is a JSON object."""
        return self._as("struct<>").isNotNull()

    def is_true(self) -> Column:
        """Return whether the value is the JSON literal ``true``."""
        return null_as_false((self._type() == "BOOLEAN") & self._as("boolean"))

    def elements(self) -> Column:
        """Extract the elements of a JSON array."""
        return self._as("array<variant>")

    def string(self) -> Column:
        """Extract a JSON string."""
        return F.when(self._type() == "STRING", self._as("string"))

    def one_of(self, allowed: Iterable[str]) -> Column:
        """Extract a JSON string that exactly matches one of the allowed values."""
        text = self._as("string")
        return F.when((self._type() == "STRING") & text.isin(*allowed), text)

    def number(self, low: float = -_MAX_FLOAT, high: float = _MAX_FLOAT) -> Column:
        """Extract a finite JSON number within the inclusive bounds."""
        value = self._as("double")
        return F.when(self._is_number() & value.between(low, high), value)

    def whole_number(self, low: int = -(2**63), high: int = 2**63 - 1) -> Column:
        """Extract an integer-valued JSON number, such as 2 or 2.0, within the inclusive bounds."""
        value = self._as("long")
        return F.when(
            self._is_number()
            & value.between(low, high)
            & (self._as("double") == value),
            value,
        )

    def lenient_number(self) -> Column:
        """Extract a JSON number, or parse a finite decimal number from a JSON string."""
        return F.coalesce(self.number(), parse_decimal(self.string()))

    def lenient_whole_number(self) -> Column:
        """Like :meth:`lenient_number`, but integer-valued only and exact across the 64-bit range."""
        text = trim_whitespace(self.string())
        parsed = F.when(
            parse_decimal(text) % 1 == 0,
            text.try_cast("decimal(38,0)").try_cast("long"),
        )
        return F.coalesce(self.whole_number(), parsed)

    def _is_number(self) -> Column:
        """Exclude the types Spark would coerce to a number; other non-numeric types already fail the cast."""
        return ~self._type().isin("STRING", "BOOLEAN")

    def _type(self) -> Column:
        return F.schema_of_variant(self.value())

    def _as(self, data_type: str) -> Column:
        return F.try_variant_get(self.column, self.path, data_type)
