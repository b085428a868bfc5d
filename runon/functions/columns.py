"""Scalar column helpers: SAM flags, CIGAR lengths, tags and natural order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAM flag bits used across the library.
PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
REVERSE = 16
FIRST_MATE = 64
SECOND_MATE = 128
SECONDARY = 256
QC_FAIL = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bit_set(flag: Column | str, bits: int) -> Column:
    """True when every bit of ``bits`` is set in ``flag``."""
    return (_col(flag).bitwiseAND(F.lit(bits))) == F.lit(bits)


def bit_unset(flag: Column | str, bits: int) -> Column:
    """True when no bit of ``bits`` is set in ``flag``."""
    return (_col(flag).bitwiseAND(F.lit(bits))) == F.lit(0)


def cigar_ref_length(cigar: Column | str) -> Column:
    """Reference bases spanned by a CIGAR string: the sum of M, D, N, = and X lengths."""
    lengths = F.regexp_extract_all(_col(cigar), F.lit(r"(\d+)[MDN=X]"), 1)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))


def read_strand(flag: Column | str) -> Column:
    """'-' when the record is reverse-complemented (flag 16), else '+'."""
    return F.when(bit_set(flag, REVERSE), F.lit("-")).otherwise(F.lit("+"))


def sam_mate(flag: Column | str) -> Column:
    """1 for a first mate (flag 64), 2 for a second mate (flag 128), else 0."""
    return (
        F.when(bit_set(flag, FIRST_MATE), F.lit(1))
        .when(bit_set(flag, SECOND_MATE), F.lit(2))
        .otherwise(F.lit(0))
    )


def tag_int(tags: Column | str, name: str) -> Column:
    """Integer value of a SAM ``NAME:i:value`` tag, null when absent."""
    value = F.regexp_extract(_col(tags), rf"(?:^|\s){name}:i:(-?\d+)", 1)
    return F.when(value == "", F.lit(None)).otherwise(value).cast("int")


def natural_key(name: Column | str, width: int = 20) -> Column:
    """Sort key that orders names naturally (chr2 before chr10).

    The name is split into maximal runs of digits and non-digits; digit runs
    are left-padded to ``width`` so byte order equals numeric order, and the
    array comparison makes a prefix sort first.
    """
    runs = F.regexp_extract_all(_col(name), F.lit(r"(\d+|\D+)"), 1)
    return F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\d"), F.lpad(r, width, "0")).otherwise(r),
    )
