"""Id checks and the reject-reason rule shared by every feed.

An id is valid when, lower-cased but not trimmed, it is exactly the canonical
8-4-4-4-12 lower-case hex form of a UUID.  The pattern is anchored with
``\\A`` and ``\\z`` because Java's ``$`` also matches before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical UUID text: 8-4-4-4-12 lower-case hex digits, nothing else.
UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

# Reject reasons, in the order they are tested; the first that applies wins.
CORRUPT = "corrupt"
SHORT_ID = "short_id"
BAD_UUID = "bad_uuid"
NO_TIME = "no_time"
NO_VALUE = "no_value"
REASONS = (CORRUPT, SHORT_ID, BAD_UUID, NO_TIME, NO_VALUE)

MIN_ID_LENGTH = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_short_id(id_col: Column | str) -> Column:
    """Null, or fewer than ten characters (code points, spaces included)."""
    c = _col(id_col)
    return c.isNull() | (F.length(c) < MIN_ID_LENGTH)


def is_uuid(id_col: Column | str) -> Column:
    """True when the lower-cased id is canonical UUID text; false for null."""
    c = _col(id_col)
    return F.coalesce(F.lower(c).rlike(UUID_PATTERN), F.lit(False))


def normalized_id(id_col: Column | str) -> Column:
    """Lower-cased id when it is valid UUID text, otherwise the raw id."""
    c = _col(id_col)
    return F.when(is_uuid(c), F.lower(c)).otherwise(c)


def reject_reason(
    id_col: Column | str,
    time_col: Column | str,
    measures: list[Column | str],
    corrupt: Column | None = None,
) -> Column:
    """First failing check of a reading, or null when the reading is valid.

    NaN is a value: only a null measure counts as missing.
    """
    c = _col(id_col)
    all_missing = F.lit(True)
    for m in measures:
        all_missing = all_missing & _col(m).isNull()
    expr = F.when(is_short_id(c), F.lit(SHORT_ID))
    if corrupt is not None:
        expr = F.when(corrupt, F.lit(CORRUPT)).when(is_short_id(c), F.lit(SHORT_ID))
    return (
        expr.when(~is_uuid(c), F.lit(BAD_UUID))
        .when(_col(time_col).isNull(), F.lit(NO_TIME))
        .when(all_missing, F.lit(NO_VALUE))
    )


def is_valid(id_col: Column | str, time_col: Column | str, measures: list[Column | str]) -> Column:
    """A reading counts when its id is UUID text, it has a time and some measure."""
    any_value = F.lit(False)
    for m in measures:
        any_value = any_value | _col(m).isNotNull()
    return is_uuid(id_col) & _col(time_col).isNotNull() & any_value
