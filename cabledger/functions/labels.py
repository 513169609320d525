"""Labels for the coded fields of a trip."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


@dataclass(frozen=True)
class CodeList:
    """A code-to-label mapping, with the names of its code and label columns."""

    code_column: str
    label_column: str
    labels: Mapping[int | str, str]

    def label_sql(self) -> str:
        """Build a ``CASE`` expression that matches codes exactly; null and unmapped codes are ``Unknown``."""
        when_clauses = " ".join(
            f"WHEN {code!r} THEN {label!r}" for code, label in self.labels.items()
        )
        return f"CASE {self.code_column} {when_clauses} ELSE {UNKNOWN!r} END"

    def label(self) -> Column:
        return F.expr(self.label_sql())


# Codes from the publisher's data dictionary, mapped to the labels shown in reports.
PAYMENT_TYPES = CodeList(
    "payment_type",
    "payment_type_desc",
    {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"},
)
VENDORS = CodeList(
    "vendor_id",
    "vendor_name",
    {1: "Creative Mobile Technologies", 2: "VeriFone"},
)
RATE_CODES = CodeList(
    "ratecode_id",
    "ratecode_desc",
    {
        1: "Standard Rate",
        2: "JFK",
        3: "Newark",
        4: "Nassau or Westchester",
        5: "Negotiated Fare",
        6: "Group Ride",
    },
)
STORE_AND_FORWARD_FLAGS = CodeList(
    "store_and_fwd_flag",
    "store_and_fwd_desc",
    {"Y": "Store and Forward", "N": "Live Trip"},
)

CODE_LISTS = (PAYMENT_TYPES, VENDORS, RATE_CODES, STORE_AND_FORWARD_FLAGS)

CARD_PAYMENT = 1
STANDARD_RATE = 1
