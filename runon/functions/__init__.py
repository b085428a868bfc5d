"""Column expressions shared by the operators.

Every helper returns a :class:`pyspark.sql.Column` built only from Spark
built-ins, so it stays inside whole-stage code generation.
"""

from runon.functions.columns import (
    bit_set,
    bit_unset,
    cigar_ref_length,
    natural_key,
    read_strand,
    sam_mate,
    tag_int,
)

__all__ = [
    "bit_set",
    "bit_unset",
    "cigar_ref_length",
    "natural_key",
    "read_strand",
    "sam_mate",
    "tag_int",
]
