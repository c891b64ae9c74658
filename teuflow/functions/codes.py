"""Column expressions for container codes and commodity (HS) codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_CUBE_DRY = "40-foot high cube 9'6\" dry general usage container"

# Container-type labels by code prefix, checked in this order:
# (prefix, label when the code contains "R", label otherwise).
CONTAINER_PREFIX_LABELS = (
    ("45", "40-foot high cube 9'6\" reefer container", "40-foot high cube 9'6\" dry general usage container"),
    ("42", "40-foot 8'6\" height reefer container", "40-foot 8'6\" height dry general usage container"),
    ("40", "40-foot standard reefer container", "40-foot standard dry general usage container"),
    ("20", "20-foot reefer container", "20-foot dry general usage container"),
)
# Label for codes without one of the prefixes above that contain "B".
BULK_LABEL = "Bulk container"
# Label for every other non-null code, the empty code included.
OTHER_LABEL = "Other container type"

CONTAINER_LABELS = tuple(label for _, reefer, dry in CONTAINER_PREFIX_LABELS
                         for label in (reefer, dry)) + (BULK_LABEL, OTHER_LABEL)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def container_type(code: Column | str) -> Column:
    """Map a raw container size/type code to one of ten labels.

    Matching is literal: case-sensitive and without trimming, so ``' 45G1'``
    and ``'45g1'``-style variants follow the rules as written.  A null code
    gives null.
    """
    code = _col(code)
    expr = F.when(code.isNull(), F.lit(None).cast("string"))
    for prefix, reefer, dry in CONTAINER_PREFIX_LABELS:
        expr = expr.when(code.startswith(prefix),
                         F.when(code.contains("R"), F.lit(reefer)).otherwise(F.lit(dry)))
    return expr.when(code.contains("B"), F.lit(BULK_LABEL)).otherwise(F.lit(OTHER_LABEL))


def hs_code_text(code: Column | str, pad: bool = True) -> Column:
    """Numeric commodity code to text.

    Null (and NaN) becomes 0, the value is truncated toward zero and written in
    decimal, with a leading zero for 0 to 9 when ``pad`` is set (``'09'``).
    Leading zeros lost upstream are not restored: 901.0 stays ``'901'``.
    """
    code = _col(code)
    filled = F.when(code.isNull() | F.isnan(code), F.lit(0.0)).otherwise(code)
    whole = filled.cast("long")
    return F.format_string("%02d", whole) if pad else whole.cast("string")


def even_hs_code_text(code: Column | str) -> Column:
    """Commodity code text with a lost leading zero restored: codes have an
    even number of digits, so 901.0 becomes ``'0901'`` and null ``'00'``."""
    text = hs_code_text(code, pad=False)
    return F.when(F.length(text) % 2 == 1, F.concat(F.lit("0"), text)).otherwise(text)


def hs_chapter(code_text: Column | str) -> Column:
    """First two characters of the commodity code text (its chapter)."""
    return F.substring(_col(code_text), 1, 2)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL null, so averages and counts skip it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
